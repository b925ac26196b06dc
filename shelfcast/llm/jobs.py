"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.chunked_bpe import encode_texts
from shelfcast.llm.hash_ring import ring_shards
from shelfcast.llm.kneser_ney import fit_language_model, score_texts
from shelfcast.llm.middle_filling import fill_in_middle, output_digests
from shelfcast.llm.near_duplicates import near_duplicates
from shelfcast.llm.norm_buckets import top_products
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.repeated_spans import remove_repeated_spans
from shelfcast.llm.stratified_search import search_documents
from shelfcast.llm.string_tiling import find_benchmark_items
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfcast.llm.url_templates import filter_urls, path_of
from shelfcast.llm.vector_links import link_vectors

#: Decided by hand: the longest rule that fits a url wins over its template.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
TOKENIZER = "byte_bpe_50k.json"
KEY_SETTING = "shelfcast.pseudonym.key"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document by the checksum of its id written as text; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page by its url.  Pages end in the id of the document they show, whose label counts as theirs: bad is toxic or of low quality."""
    pages = table(spark, root, "pages")
    shown = pages.select("url", F.regexp_extract(path_of(F.col("url")), r"(\d+)[^/\d]*/?$", 1).try_cast("long").alias("doc_id"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    return filter_urls(pages, shown.join(labels, "doc_id").select("url", "bad"), URL_RULES)


def toxicity_model(spark: SparkSession, documents: DataFrame, root: str) -> ToxicityModel:
    """Learns from the labelled documents outside the held-out fifth."""
    labels = table(spark, root, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(documents, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the fifth of them that the model never learnt from marked as held out."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, documents, root))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.95."""
    return link_vectors(table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and the one kept of each class."""
    return near_duplicates(table(spark, root, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms.  A session without one gets a random one, so its pseudonyms are linked with each other only."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(16))
    return spark.conf.get(KEY_SETTING)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the personal data in its text replaced by pseudonyms."""
    return pseudonymise(table(spark, root, "documents").select("doc_id", "text"), pseudonym_key(spark))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that never saw the held-out seventh."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = fit_language_model(documents.where(~held_out))
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 35-word runs that occur more than once."""
    kept = remove_repeated_spans(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return ring_shards(rows, [F.col("doc_id"), F.col("text_crc32")], 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def middle_filled_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-middle output and of the text restored from it."""
    outputs = fill_in_middle(table(spark, root, "documents"))
    return output_digests(outputs).withColumn("doc_id", F.col("doc_id").cast("long"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings in steps of 1/256, rounded down; those with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = whole_vectors(table(spark, root, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
