import re
from collections import Counter

import numpy as np

from shelfcast.llm import repeated_spans as R


def brute(texts, span):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + span]) for w in split for i in range(len(w) - span + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - span + 1):
            if seen[tuple(w[i:i + span])] > 1:
                gone.update(range(i, i + span))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_equals_a_count_of_every_run(spark, monkeypatch):
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{x}é" if x % 7 == 0 else f"w{x}" for x in rng.integers(0, 400, n)]
    shared, common = word(60), word(12)
    texts = [None, "", " \t\n", "one", " ".join(word(9)), " ".join(["same"] * 50)]
    for i in range(60):
        body = word(int(rng.integers(5, 200)))
        if i % 3 == 0:
            body[2:2] = shared[i % 5:40 + i % 20]
        if i % 4 == 0:
            body += common
        texts.append("  ".join(body) if i % 2 else "\n".join(body))
    texts += [texts[-1]] * 30
    monkeypatch.setattr(R.W, "SLICE_BYTES", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, places string, text_key int").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in R.remove_repeated_spans(docs, span=12, seed=4).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(enumerate(brute(texts, 12)))


def test_edges_around_a_common_passage_are_spread(spark):
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    passage = word(15)
    texts = [" ".join(word(20) + passage + word(20)) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rows = []
    paths = R._paths

    def watched(span, seed, crowded):
        rows.append(len(crowded))
        return paths(span, seed, crowded)

    R._paths = watched
    try:
        places = R.repeated_places(docs, span=12, seed=4, crowd=1000).collect()
    finally:
        R._paths = paths
    assert rows[0] > 0
    # the four runs of 12 words inside the passage repeat, those around it do not
    assert len(places) == 300 and all(sum(p & 0xFFFF for p in r.places) == 4 for r in places)


def test_removes_the_same_words_with_all_anchors_spread(spark, monkeypatch):
    rng = np.random.default_rng(9)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 3, n)]
    docs = spark.createDataFrame([(i, " ".join(word(int(n)))) for i, n in enumerate(rng.integers(5, 60, 120))], "doc_id long, text string").repartition(4)
    rows = lambda: sorted(map(tuple, R.remove_repeated_spans(docs, span=9, seed=4).collect()))
    together = rows()
    places = R.repeated_places
    monkeypatch.setattr(R, "repeated_places", lambda documents, text, span, seed: places(documents, text, span, seed, crowd=1))
    assert rows() == together == [(i, *x) for i, x in enumerate(brute([r.text for r in docs.orderBy("doc_id").collect()], 9))]
    assert 0 < sum(r[2] for r in together) < sum(r[1] for r in together)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert R.remove_repeated_spans(docs).collect() == []
