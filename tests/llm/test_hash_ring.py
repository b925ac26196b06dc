from collections import defaultdict

from pyspark.sql import functions as F

from shelfcast.llm.hash_ring import fill, ring_owners, ring_shards


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select(F.when(F.col("id") < 700, F.col("id")).alias("k"), F.lit("x").alias("shard"), F.lit(1).alias("size"))
    slots = defaultdict(list)
    for r in ring_shards(rows, [F.col("k")], 8).collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(9000)
    a, b = ({r.id: r.shard for r in ring_shards(rows, [F.col("id")], n).collect()} for n in (8, 9))
    assert sum(a[k] != b[k] for k in a) < 9000 * 0.4


def test_an_empty_table(spark):
    assert ring_shards(spark.range(0), [F.col("id")], 8).collect() == []


def test_other_columns_keep_their_values(spark):
    names = ["_hash", "_place", "_rank", "first", "end", "hash", "place", "rank", "row"]
    rows = spark.range(40).select("id", *[(F.col("id") * 10 + i).alias(n) for i, n in enumerate(names)])
    got = ring_shards(rows, [F.col("id")], 3)
    assert got.columns == ["id", *names, "shard", "slot"]
    assert got.select(*rows.columns).exceptAll(rows).count() == 0 and got.count() == 40


def test_rows_go_clockwise_to_the_first_shard_with_room():
    owners = ring_owners(3, 5, 50)
    counts = {place: 1 + place % 4 for place in range(0, 50, 3)}
    room = [sum(counts.values()) // 3 + (s < sum(counts.values()) % 3) for s in range(3)]
    want = []
    for place, rows in counts.items():
        for row in range(rows):
            at = place
            while not room[owners[at]]:
                at = (at + 1) % 50
            room[owners[at]] -= 1
            want.append((place, row, owners[at]))
    assert [(s.place, s.first + i, s.shard) for s in fill(counts, owners, 3) for i in range(s.rows)] == want
