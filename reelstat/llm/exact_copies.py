"""Exact copies of documents, found by comparing chunk recipes.

A text, with white space deleted, is cut into chunks at places its own content determines, so equal
texts have equal chunks. Each distinct chunk gets an identifier, and a document's recipe is its
ordered list of identifiers; documents are equal when their recipes are. Only distinct chunks are
moved to check identifiers against texts; whole documents never are, so very long texts and groups
that hold a third of all rows cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import run_folder

#: A chunk ends at the first sentence or list mark after 512 characters, at the latest after 4096.
CHUNKS = r"(?s).{512,4095}?[.!?|;:\u3002\uFF01\uFF1F]|.{1,4096}"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs, line ends, vertical tabs and form feeds; NULL is empty."""
    out = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        out = F.replace(out, F.lit(mark), F.lit(""))
    return out


def chunks_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def _identifier(chunk: Column) -> Column:
    """128 bits of two independent hashes."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit("second"), chunk).alias("b"))


def exact_copy_groups(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", identify=_identifier) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal documents the one with the most code points in its original text stays, then the one
    with the smallest id; ``keep_id`` names it. NULL texts equal empty ones. Repeated ids stay
    separate rows. Should two different chunks ever share an identifier, the recipes of all
    documents carry the texts of such chunks as well, so the result is exact in any case.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("text"),
    )
    chunked = texts.select("doc_id", "n_chars", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), chunks_of(F.col("text")).alias("chunks"))
    folder = run_folder(spark, "exact_copies")
    distinct = chunked.select(F.explode("chunks").alias("chunk")).distinct()
    shared = distinct.groupBy(identify(F.col("chunk")).alias("id")).count().where("count > 1").select("id")
    shared.write.parquet(f"{folder}/shared_identifiers")
    shared = spark.read.parquet(f"{folder}/shared_identifiers")

    if shared.isEmpty():
        recipes = chunked.select("doc_id", "n_chars", "text_sha256", F.transform("chunks", identify).alias("recipe"))
    else:
        row = F.monotonically_increasing_id()
        chunked.select(row.alias("row"), "*").write.parquet(f"{folder}/chunked")
        rows = spark.read.parquet(f"{folder}/chunked")
        parts = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).withColumn("id", identify(F.col("chunk")))
        parts = parts.join(shared.withColumn("text", F.lit(True)), "id", "left")
        part = F.struct("at", "id", F.when(F.col("text"), F.col("chunk")).alias("text"))
        recipe = F.transform(F.array_sort(F.collect_list(part)), lambda p: F.struct(p["id"].alias("id"), p["text"].alias("text")))
        made = parts.groupBy("row").agg(recipe.alias("recipe"))
        recipes = rows.drop("chunks").join(made, "row", "left").drop("row")
    recipes.write.parquet(f"{folder}/recipes")
    recipes = spark.read.parquet(f"{folder}/recipes")

    best = F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id")))
    groups = recipes.groupBy("recipe").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    same = F.col("d.recipe").eqNullSafe(F.col("g.recipe"))
    return (
        recipes.alias("d")
        .join(groups.alias("g"), same)
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )
