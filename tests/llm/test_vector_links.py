import numpy as np

from shelfcast.llm.vector_links import link_vectors


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = [list(map(float, base[i % 40] + rng.normal(size=16) * (0.05 + 0.3 * (i % 3)))) for i in range(300)]
    vectors += [vectors[0]] * 25 + [[3 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    X = np.array(vectors)
    unit = X / np.linalg.norm(X, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(X), dtype=bool)
    root = np.arange(len(X))
    for _ in range(len(X)):
        least = np.minimum(root, np.where(near, root, len(X)).min(1))
        if (least == root).all():
            break
        root = least
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rep int"), tile=90).collect()}
    want = {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(X))}
    assert got == want | {i: (0, i, True) for i in range(len(X), len(rows))}


def test_an_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
