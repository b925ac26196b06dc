import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import norm_buckets as B
from shelfcast.llm.jobs import whole_vectors


def by_hand(vectors, queries, k):
    out = []
    for q, x in queries.items():
        found = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors.items() if v != q and len(x) == len(y))
        out += [(q, rank, v, -score) for rank, (score, v) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket", [40, 10_000])
@pytest.mark.parametrize("cosine", [0.0, 0.6, 2.0])
def test_products_equal_a_comparison_of_all_pairs(spark, bucket, cosine):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8)) * rng.lognormal(4, 1.5, size=(30, 1))
    vectors = {i: [int(x) for x in base[i % 30] * (1 + i % 3) + rng.normal(size=8) * 5] for i in range(400)}
    vectors |= {400 + i: vectors[7] for i in range(60)} | {500: [0] * 8, 501: [0] * 8, 502: [1, 2], 503: [3, 4], 504: [5]}
    rows = [(i, v, 0, 0) for i, v in vectors.items()] + [(9, vectors[9], 1, 1), (600, None, 0, 0), (601, [], 0, 0), (602, [1] * 7 + [None], 0, 0), (None, vectors[1], 0, 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, bucket int, part int")
    got = B.top_products(table, table.where("vec_id % 3 = 0"), bucket_rows=bucket, group_rows=50, coordinate_cosine=cosine).collect()
    assert sorted(map(tuple, got)) == by_hand(vectors, {i: v for i, v in vectors.items() if i % 3 == 0}, 5)


def test_products_beyond_double_precision(spark):
    big = 1 << 30
    vectors = {i: [big + i % 7, big - i % 5, i] for i in range(50)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert sorted(map(tuple, B.top_products(table, table, bucket_rows=10).collect())) == by_hand(vectors, vectors, 5)


def test_coordinates_rule_out_no_vector_that_reaches_the_cosine():
    rng = np.random.default_rng(5)
    units = rng.normal(size=(2000, 6))
    units /= np.linalg.norm(units, axis=1)[:, None]
    for query in units[:20]:
        possible = B.near_coordinates(query, units.T, 0.9, 4)
        assert possible[units @ query >= 0.9].all() and possible.mean() < 0.5


def test_embeddings_are_rounded_down_and_odd_ones_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0])]
    got = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in got] == [(1, [128, -1])]


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    some = spark.range(1).select(F.col("id").alias("vec_id"), F.array(F.lit(1)).alias("vector"))
    assert B.top_products(none, none).collect() == B.top_products(none, some).collect() == B.top_products(some, some).collect() == []
