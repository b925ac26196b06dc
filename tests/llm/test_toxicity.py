import numpy as np

from shelfcast.llm.toxicity import fit_toxicity, score_toxicity


def made_up(rng, toxic):
    words = [f"w{x}" for x in rng.zipf(1.3, 80) % 500]
    if toxic:
        words[10:10] = ["Awful,", "person"]
    elif rng.random() < 0.5:
        words[5:5] = ["person"]
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(1)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    documents = spark.createDataFrame([(*r, 7) for r in rows] + [(9001, None, 1, 7), (9002, "", 0, 7), (9003, "x", 0, 7), rows[0] + (7,)], "doc_id long, text string, label int, place int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows[:1200]] + [(9001, 1), (9002, 0), (9003, None), (None, 1), (9999, 1)], "doc_id long, label int")
    model = fit_toxicity(documents, labels)
    assert 0 < len(model.places) < 5000
    test = spark.createDataFrame([(*r, "s") for r in rows[1200:]] + [(-1, None, None, "s"), (-2, "", None, "s")], "doc_id long, text string, label int, score string")
    got = {r.doc_id: r.score for r in score_toxicity(test, model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(label) for i, _, label in rows[1200:]]) > 0.97
    assert got[-1] == got[-2] < 0.5


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame([], "doc_id long, label int"))
    assert score_toxicity(spark.createDataFrame([("a",)], "text string"), model).first().score == 0.5
