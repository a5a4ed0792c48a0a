"""Builds a training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps itself, with the
same columns; the last one writes the token files and returns what they hold. Between stages the
documents are written as Parquet, so a lost machine never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import contamination, jaccard_join, language_id, source_mixing, token_files
from reelstat.session import bound_text_batches, read_table, run_folder

#: A text less like every known language than this is no text in any of them.
LEAST_LANGUAGE_SCORE = 0.1
#: Texts of fewer letters have too few n-grams for their score to tell.
LEAST_SCORED_LETTERS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and longer ones unlike every language of the labelled ones."""
    bound_text_batches(spark)
    found = language_id.identify_language(docs, language_id.learn_profiles(docs), lang_col="_lang", score_col="_score")
    short = F.regexp_count("text", F.lit(r"\p{L}")) < LEAST_SCORED_LETTERS
    known = (F.col("_lang") != language_id.UNDETERMINED) & ((F.col("_score") >= LEAST_LANGUAGE_SCORE) | short)
    return found.where(known).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every class of near copies."""
    bound_text_batches(spark)
    return jaccard_join.one_of_each_class(docs, jaccard_join.similarity_join(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row, or all of a shorter item, of a benchmark."""
    bound_text_batches(spark)
    report = contamination.contamination_report(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples nine tenths of the tokens towards evener shares of sources and languages, with topics
    as they are; mildly, since every step towards even shares costs clean documents."""
    topics = docs.select("doc_id", "text", "source", "lang", source_mixing.text_form(F.col("text")).alias("_topic"), F.struct("*").alias("_document"))
    mixed = source_mixing.sample_to_mix(topics, {"source": 0.9, "lang": 0.9, "_topic": 1.0}, keep=0.9)
    return mixed.where("kept").select("_document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    bound_text_batches(spark)
    path = f"{run_folder(spark, 'corpus')}/tokens"
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_stages")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
