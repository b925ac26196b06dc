import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import stratified_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(documents, items, k):
    held = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def sample():
    rng = np.random.default_rng(6)
    word = lambda n: " ".join(f"W{int(x)}" for x in rng.zipf(1.4, n) % 300)
    documents = [(i, word(int(rng.integers(1, 90)))) for i in range(500)]
    documents += [(500 + i, documents[3][1]) for i in range(30)] + [(600, None), (601, ""), (602, "É é, w1-w2_W3"), (None, "w1 w2 w3"), (7, "w1 w9"), (603, "w5 " * 20_000)]
    items = [(i, word(12)) for i in range(20)] + [(20, "é É"), (21, None), (22, "nowhere"), (23, "")]
    return documents, items


@pytest.mark.parametrize("size", [1 << 20, 200])
def test_results_equal_a_ranking_of_all_documents(spark, size):
    documents, items = sample()
    docs = spark.createDataFrame([(*d, 1, 1) for d in documents], "doc_id long, text string, score int, normaliser int").repartition(4)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = S.search_documents(docs, asked, k=7, block_bytes=size).collect()
    assert sorted(map(tuple, got)) == by_hand(documents, items, 7)


def test_indexes_searched_one_after_another_keep_the_best(spark):
    documents, items = sample()
    rows = [(i, t) for i, t in documents if i is not None]
    block = S.Items(*map(list, zip(*items)))
    words = S.W.words_of(S.pa.array([t for _, t in rows]), S.W.PLAIN)
    owner, term, count = S._held(words, block.terms)
    ids, normalisers = np.array([i for i, _ in rows]), 75 + np.diff(words.offsets)
    index = lambda a, b: S.Index(ids[a:b], normalisers[a:b], np.bincount(owner, minlength=len(ids))[a:b], *(x[(owner >= a) & (owner < b)] for x in (term, count)), len(block.terms))
    own, times = block.own[0]
    whole = index(0, len(ids)).search(own, times, [], 9)
    assert index(200, len(ids)).search(own, times, index(0, 200).search(own, times, [], 9), 9) == whole
    assert all((index(0, 90).scores(s, own, times) <= b).all() for s, b in enumerate(index(0, 90).bounds(own, times)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "...")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert S.search_documents(docs.limit(0), items).collect() == S.search_documents(docs, items.limit(0)).collect() == []
    assert [r.doc_id for r in S.search_documents(docs, items).collect()] == [1]
