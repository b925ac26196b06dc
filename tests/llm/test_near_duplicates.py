import re
from collections import Counter

import numpy as np
import pyarrow as pa

from shelfcast.llm import near_duplicates as N


def shingles(text, n=5):
    w = re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()
    return Counter(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else Counter()


def alike(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_weighted_similarity():
    a = " ".join(["x y"] * 40 + [f"a{i}" for i in range(60)])
    b = " ".join(["x y"] * 25 + [f"a{i}" for i in range(75)])
    found = N.signatures(*N.counted_shingles(pa.array([a, b, None]), 2), 3, 4000)
    assert abs((found[0] == found[1]).mean() - alike(shingles(a, 2), shingles(b, 2))) < 0.04
    assert np.isinf(found[2]).all()


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "  ", "one two", "One, two!", "!!!"]
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 3000, int(rng.integers(20, 300)))]
        for edits in (0, 0, 1, 2, 4, 9, 15, 25):
            copy = list(base)
            for i in rng.integers(0, len(copy), edits * len(copy) // 150):
                copy[i] = f"e{rng.integers(1 << 30)}"
            texts.append(" ".join(copy))
    found = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if found[i] and (alike(found[i], found[j]) >= 0.8) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: (r.component_id, r.kept) for r in N.near_duplicates(docs, tile=5).collect()}
    assert got == {i: (r, r == i) for i, r in enumerate(root)}
    assert len(set(root)) < len(root) - 20


def test_large_buckets_meet_in_few_cells_and_miss_no_pair(spark):
    members = spark.range(200).selectExpr("1L as bucket", "id as node", "if(id < 185, 0L, id) as component")
    cells = {}
    for r in N._crossed(members, 10).collect():
        cells.setdefault(r.cell, set()).add(r.node)
    met = {(a, b) for c in cells.values() for a in c for b in c if a < b}
    assert met >= {(a, b) for b in range(185, 200) for a in range(b)}
    # two parts of the others at most meet a part of the largest class
    assert sum(map(len, cells.values())) <= 2 * 185 + 15 * 25 and max(map(len, cells.values())) < 60


def test_an_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
