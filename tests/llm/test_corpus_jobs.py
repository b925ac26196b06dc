"""Corpus jobs and the cleaning pipeline over whole tables."""

import re
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import jobs

WORDS = " ".join(f"word{i}" for i in range(60))


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", jobs.fold("id", 7).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 7 for r in rows)


def test_url_rules(spark, root_odd):
    def by_hand(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2], re.S).groups() if url and "://" in url else ("", "")
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in jobs.URL_RULES if f".{host}".endswith(f".{r.partition('/')[0]}") and path.startswith("/" + r.partition("/")[2])]
        return host, path, max(fits, key=len, default=None)

    pages = pq.read_table(f"{root_odd}/pages.parquet", columns=["page_id", "url"]).to_pylist()
    got = jobs.url_verdicts(spark, root_odd).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in got), key=str) == sorted(((p["page_id"], *by_hand(p["url"])) for p in pages), key=str)
    assert all(r.verdict == jobs.URL_RULES.get(r.rule, r.verdict) for r in got) and {r.verdict for r in got} <= {"allow", "block"}


def test_one_document_of_each_class_stays(spark):
    rows = [(1, WORDS), (2, WORDS), (None, WORDS), (3, f"{WORDS} more"), (4, "alone among all others here"), (4, WORDS), (None, "no other text is like this"), (5, None), (5, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert sum((t or "").startswith(WORDS) for t in texts) == 1 and {t for _, t in rows[4:5] + rows[6:]} < set(texts) and len(texts) == 5


def test_only_documents_with_an_item_go(spark, tmp_path):
    spark.createDataFrame([(1, WORDS)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"a {WORDS} b"), (None, "clean"), (7, f"{WORDS} c"), (7, "clean too"), (8, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == [(7, "clean too"), (8, None), (None, "clean")]


def test_pseudonyms_of_a_session_are_linked(spark):
    assert jobs.pseudonym_key(spark) == jobs.pseudonym_key(spark) != ""


def test_pipeline_keeps_columns_and_round_trips(spark, root_odd):
    before = jobs.table(spark, root_odd, "documents")
    after = corpus_pipeline.run(spark, root_odd)
    assert 0 < after.count() < before.count() and set(before.columns) <= set(after.columns)
    assert after.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "benchmark_leaks", "personal_data", "tokens"]
