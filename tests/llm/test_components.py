import re

from shelfcast.llm.components import _nearest, components


def test_chains_rings_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (30, 31), (40, 40), (None, 3), (50, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 31: 30, 32: 30, 50: 50, 60: 50}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_smallest_neighbours_take_one_shuffle(spark):
    found = _nearest(spark.range(100).selectExpr("id as u", "explode(array(id % 7, id % 5, id % 5)) as v"))
    assert {(r.u, r.v, r.m) for r in found.collect()} == {(i, v, min(i % 7, i % 5)) for i in range(100) for v in (i % 7, i % 5)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange ", plan)) == 1
