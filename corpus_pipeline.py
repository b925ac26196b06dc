"""Cleans and tokenizes a document table in five stages, each written before the next one reads it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.chunked_bpe import encode_texts
from shelfcast.llm.near_duplicates import near_duplicates
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.string_tiling import find_benchmark_items
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, scores under 0.5."""
    return score_toxicity(docs, jobs.toxicity_model(spark, docs, sf_dir)).where("score < 0.5").select(*docs.columns)


def named_by_row(docs: DataFrame) -> DataFrame:
    """Texts under a name that takes in id and text, so that null and repeated ids do not mix documents up."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose ``row`` isn't among ``gone``."""
    return docs.join(gone.select(F.col("row").alias("_gone")).distinct(), F.xxhash64("doc_id", "text") == F.col("_gone"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates; rows equal in id and text count as one."""
    return without(docs, near_duplicates(named_by_row(docs), "row").where("not kept").withColumnRenamed("doc_id", "row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return without(docs, find_benchmark_items(named_by_row(docs), jobs.table(spark, sf_dir, "benchmark"), "row").withColumnRenamed("doc_id", "row"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymise(docs, jobs.pseudonym_key(spark)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their tokens (little-endian 32-bit ids) and the text that those decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is a Parquet table in the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
