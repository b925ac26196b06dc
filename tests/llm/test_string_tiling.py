import re

import numpy as np

from shelfcast.llm.string_tiling import find_benchmark_items


def tiled_words(document, item, least):
    """Greedy tiling by trying every pair of places for the longest free match, the first one on ties."""
    free_document, free_item, total = [True] * len(document), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for d in range(len(document)):
            for i in range(len(item)):
                n = 0
                while d + n < len(document) and i + n < len(item) and free_document[d + n] and free_item[i + n] and document[d + n] == item[i + n]:
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < least:
            return total
        free_document[d:d + n] = free_item[i:i + n] = [False] * n
        total += n


def test_equals_trying_all_places(spark):
    rng = np.random.default_rng(6)
    text = lambda kinds, n: " ".join(f"{'aB'[x % 2]}{x}" for x in rng.integers(0, kinds, n))
    texts = [text(kinds, int(n)) for kinds in (1, 2, 3, 12) for n in rng.integers(3, 45, 12)]
    items = [text(kinds, int(n)) for kinds in (1, 2, 3) for n in rng.integers(5, 30, 4)]
    texts += [f"{t}, {i[3:]}; {i}" for t, i in zip(texts, items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall("[a-z0-9]+", t.lower())
    want = {}
    for d, t in enumerate(texts):
        for i, item in enumerate(items):
            n = tiled_words(split(t), split(item), 3)
            if n >= 0.6 * len(split(item)):
                want[d, i] = n
    got = {(r.doc_id, r.item_id): r.matched_words for r in find_benchmark_items(docs, bench, least=3).collect()}
    assert got == want and len(want) > 50


def test_a_million_equal_words(spark):
    docs = spark.createDataFrame([(1, "so " * 10**6), (2, "so " * 100)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "so " * 400), (8, "so " * 150 + "then " + "so " * 150)], "item_id long, text string")
    assert sorted(map(tuple, find_benchmark_items(docs, bench).collect())) == [(1, 7, 400, 1.0), (1, 8, 300, 300 / 301)]


def test_finds_whole_changed_and_reordered_items_only(spark):
    rng = np.random.default_rng(4)
    word = lambda n: [f"v{x}" for x in rng.integers(0, 5000, n)]
    items = [word(40) for _ in range(30)]
    doc = lambda middle: " ".join(word(50) + middle + word(50))
    moved = items[1][20:] + word(5) + items[1][:20]
    edited = items[2][:12] + ["changed"] + items[2][13:30] + ["again"] + items[2][31:]
    texts = [doc(items[0]), doc(moved), doc(edited), doc(items[3][:12]), None, "", doc([]), " ".join(items[4]).upper().replace(" ", ", "), doc(items[5][:7] * 9), doc(items[0])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(0, " ".join(items[0])), (90, None), (91, "a b"), (92, "")], "item_id long, text string")
    for size in (16 << 20, 900):
        got = sorted((r.doc_id, r.item_id, r.matched_words) for r in find_benchmark_items(docs, bench, block_bytes=size).collect())
        assert got == [(0, 0, 40), (1, 1, 40), (2, 2, 38), (7, 4, 40), (9, 0, 40)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).collect() == []
    assert find_benchmark_items(docs.limit(0), docs.select("doc_id", "text").toDF("item_id", "text")).collect() == []
