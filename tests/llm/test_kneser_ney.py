import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import kneser_ney as K

TEXTS = ["the cat sat on the mat", "The  dog sat\non the log", None, "", "a cat and a dog", "café été", "the the the the"] * 3


def tokens(t):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"]


@pytest.fixture(scope="module")
def model(spark):
    return K.fit_language_model(spark.createDataFrame([(t, 1) for t in TEXTS], "text string, key int").repartition(3), order=4)


def test_base_scores_follow_token_counts(spark, model):
    seen = Counter(w for t in TEXTS for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    tests = ["the cat flew", None, "unseen words only", "dog " * 500]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(tests)], "doc_id long, text string, score double")
    for r in K.score_texts(docs, model).collect():
        words = tokens(tests[r.doc_id])
        want = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert r.base_score == pytest.approx(want) and r.score < 0
    assert (model.tokens, model.types) == (n, v)


def by_hand(order):
    """The model's formula over plain dictionaries: probability of a word after a context, and the weight of an even choice among all words."""
    grams = Counter()
    for t in TEXTS:
        padded = ["\n"] * (order - 1) + tokens(t)
        grams.update(tuple(padded[i:i + order]) for i in range(len(padded) - order + 1))
    levels = {order: grams}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])

    def probability(gram):
        seen, unseen = 0.0, 1.0
        for size in range(1, order + 1):
            n = [max(1, sum(c == i for c in levels[size].values())) for i in range(5)]
            y = n[1] / (n[1] + 2 * n[2])
            cut = [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i - 0.05) for i in (1, 2, 3)]
            part = gram[order - size:]
            after = [c for g, c in levels[size].items() if g[:-1] == part[:-1]]
            if after:
                weight = sum(cut[min(c, 3)] for c in after) / sum(after)
                c = levels[size][part]
                seen, unseen = (c - cut[min(c, 3)]) / sum(after) + weight * seen, weight * unseen
        return seen, unseen
    return probability


def test_scores_equal_the_formula_by_hand(spark, model):
    probability = by_hand(4)
    tests = ["the cat sat on the log", "a dog sat on a zebra", "", "mat the on sat cat the"]
    for r in K.score_texts(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).collect():
        padded, want = ["\n"] * 3 + tokens(tests[r.doc_id]), 0
        for i in range(len(padded) - 3):
            seen, unseen = probability(tuple(padded[i:i + 4]))
            want += math.log10(seen + unseen / (model.types + 1))
        assert r.score == pytest.approx(want)


def test_probabilities_of_all_next_words_sum_to_one():
    probability = by_hand(4)
    words = {w for t in TEXTS for w in tokens(t)}
    for context in (("\n", "\n", "the"), ("cat", "sat", "on"), ("no", "such", "words")):
        parts = [probability((*context, w)) for w in words]
        assert sum(p for p, _ in parts) + parts[0][1] == pytest.approx(1)


def test_frequent_words_keep_their_counts(spark):
    train = spark.createDataFrame([("a b " * 300 + "c",)], "text string")
    model = K.fit_language_model(train, order=2)
    numbers, seen, texts, end = K.numbered(K.W.words_of(K.pa.array(["a b a c"]), K.W.LOWER), model.counts.open())
    top = model.tables[1]
    assert top.find(top.open(), K.ngrams(numbers, texts, 2, end))[0][:, 0].tolist() == [1, 300, 299, 0, 1]


def test_a_word_depends_on_the_word_before_the_last(spark):
    train = spark.createDataFrame([("red elephants run",), ("blue elephants sleep",)] * 20, "text string")
    tests = spark.createDataFrame([(0, "red elephants run"), (1, "red elephants sleep"), (2, "x" * 2000)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in K.score_texts(tests, K.fit_language_model(train)).collect()}
    assert score[0] > score[1] + 1 and math.isfinite(score[2])


def test_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = K.fit_language_model(empty)
    assert K.score_texts(empty, model).collect() == []
    only = K.score_texts(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), model).first()
    assert (only.score, only.base_score, only.n_known) == (0, 0, 0)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    import random

    draw = random.Random(3)
    text = lambda: " ".join(f"{a} {a}{draw.randrange(3)} x{draw.randrange(10**6)}" for a in draw.choices("abcdefgh", k=40))
    model = K.fit_language_model(spark.createDataFrame([(text(),) for _ in range(300)], "text string"))
    scored = K.score_texts(spark.createDataFrame([(i, text()) for i in range(50)], "doc_id long, text string"), model).collect()
    assert all(r.score > r.base_score for r in scored)


def test_large_contexts_are_stored_and_small_ones_added_up(spark):
    texts = [f"in the w{i} end" for i in range(100)] + ["on the way"] * 300 + ["at the inn", "at the sea"]
    model = K.fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    numbers, _, starts, end = K.numbered(K.W.words_of(K.pa.array(["in the w5", "on the way", "at the sea", "by the sea"]), K.W.LOWER), model.counts.open())
    table = model.tables[2]
    counts, contexts = table.find(table.open(), K.ngrams(numbers, starts, 3, end)[:, 2::4])
    assert counts[:, 0].tolist() == [1, 300, 1, 0] and contexts.tolist() == [[100, 100, 0, 0], [300, 0, 0, 1], [2, 2, 0, 0], [0, 0, 0, 0]]


def test_words_that_follow_one_another_are_looked_up_once(monkeypatch):
    grams, looked_for = np.array([[9, 9, 4, 7, 9, 2], [9, 4, 7, 9, 2, 8], [4, 7, 9, 2, 8, 4]], np.uint32), []
    unique = np.unique
    monkeypatch.setattr(K.np, "unique", lambda values, **how: looked_for.append(values.size) or unique(values, **how))
    words, before, last = K.last_two(grams)
    assert words.tolist() == [2, 4, 7, 8, 9] and (words[before] == grams[-2]).all() and (words[last] == grams[-1]).all()
    assert looked_for == [1, 7]
    jumps = np.array([[5, 1, 5], [2, 2, 3]], np.uint32)
    words, before, last = K.last_two(jumps)
    assert words.tolist() == [1, 2, 3, 5] and (words[before] == jumps[0]).all() and (words[last] == jumps[1]).all()
