"""The operators applied to whole tables, as functions of a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import chat_examples, contamination, html_text, jaccard_join, language_id, passage_quality, piece_ids, source_mixing, token_files
from reelstat.llm.collocations import collocations
from reelstat.llm.exact_copies import exact_copy_groups
from reelstat.llm.vector_clusters import cluster_vectors
from reelstat.session import read_table, run_folder


def _held_out(parts: int, part: int) -> Column:
    """Rows kept out of learning: one of ``parts`` parts, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items."""
    return contamination.contamination_report(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Position, length and checksum of every document in the written token files."""
    path = f"{run_folder(spark, 'token_files')}/orc"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, vocabulary, end_id=2)
    files = token_files.read_token_files(spark, path)
    return files.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_text.extract_pages(read_table(spark, tables, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labels of the two thirds not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~_held_out(3, 1))
    scored = passage_quality.score_quality(docs, passage_quality.learn_quality(docs, labels)).drop("text")
    return scored.withColumns({"held_out": _held_out(3, 1), "predicted": (F.col("score") >= 0.5).cast("int")})


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copy_groups(read_table(spark, tables, "documents"))


def chat_training_examples(turns: DataFrame) -> DataFrame:
    """Write the training examples of conversations and sum up what the files hold."""
    path = f"{run_folder(turns.sparkSession, 'chat_examples')}/examples"
    chat_examples.format_examples(turns).write.option("compression", "zstd").parquet(path)
    return chat_examples.summarize_examples(turns.sparkSession.read.parquet(path))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that every document belongs to, and its number of links."""
    return jaccard_join.similarity_join(read_table(spark, tables, "documents"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its weight and draw in a mix of 70% of all tokens that evens out sources
    and languages and keeps the shares of topics. The documents have no topic of their own, so the form of the text
    stands in."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "text")
    docs = docs.withColumn("topic", source_mixing.text_form(F.col("text")))
    mixed = source_mixing.sample_to_mix(docs, {"source": 0.7, "lang": 0.7, "topic": 1.0}, keep=0.7)
    return mixed.drop("text")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and a checksum of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = piece_ids.encode_pieces(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    return piece_ids.decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(read_table(spark, tables, "documents"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every whole embedding, after five rounds over forty centroids."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))
