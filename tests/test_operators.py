"""Operators against direct computations on small tables built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loomstat.functions.text import jvm_split, space_tokens, word_tokens
from loomstat.operators.aggregates import (combine_by_key, fold_concat, positional_bucket, sorted_values,
                                           sum_of_bucket_extrema, sum_of_bucket_max)
from loomstat.operators.positional import row_index, zip_by_position, zip_within_bucket
from loomstat.operators.relational import conform, subtract_rows, union_all
from loomstat.operators.sampling import poisson_sample
from loomstat.operators.sequence import step_counts, steps_and_visits


def test_row_index_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(1000) * 1000 + i, rnd.choice("abc")) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, g string")
    got = dict((r.k, r.i) for r in row_index(df, [F.col("k")], "i", num_partitions=6).collect())
    assert got == {k: i for i, (k, _) in enumerate(sorted(rows))}


def test_row_index_within_groups_and_descending(spark):
    rows = [(i % 3, i, None if i % 7 == 0 else i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    got = {(r.g, r.k): r.i for r in
           row_index(df, [F.col("v").desc_nulls_last(), F.col("k")], "i", group=["g"], num_partitions=5).collect()}
    for g in range(3):
        members = sorted((r for r in rows if r[0] == g),
                         key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        assert [got[(g, r[1])] for r in members] == list(range(len(members)))


def test_zip_by_position_pairs_and_fails_on_unequal(spark):
    letters = spark.createDataFrame([(c,) for c in "qdzkm"], "letter string")
    squares = spark.range(11, 16).selectExpr("id * id as square")
    got = zip_by_position(letters, squares, [F.col("letter")], [F.desc("square")]).collect()
    assert sorted(map(tuple, got)) == [(0, "d", 225), (1, "k", 196), (2, "m", 169), (3, "q", 144), (4, "z", 121)]
    with pytest.raises(ValueError):
        zip_by_position(letters, squares.limit(3), [F.col("letter")], [F.col("square")])


def test_zip_within_bucket_stops_at_shorter_side(spark):
    left = spark.createDataFrame([(9, "u"), (9, "s"), (9, "t"), (2, "v"), (None, "n")], "b int, x string")
    right = spark.createDataFrame([(2, 0.5), (2, 0.25), (9, 8.0), (9, 6.5), (4, 1.0)], "b int, y double")
    got = zip_within_bucket(left, right, "b", [F.col("x")], [F.col("y")]).select("b", "position", "x", "y").collect()
    assert sorted(map(tuple, got)) == [(2, 0, "v", 0.25), (9, 0, "s", 6.5), (9, 1, "t", 8.0)]


def test_step_counts_across_partition_boundaries(spark):
    rnd = random.Random(3)
    rows = []
    for s in range(12):
        n = 200 if s == 0 else rnd.randrange(1, 15)  # session 0 is a hot group spanning partitions
        for t in range(n):
            rows.append((f"s{s}", t, f"r{s}-{t}", str(rnd.randrange(4))))
    df = spark.createDataFrame(rows, "g string, t int, rid string, page string")
    got = {(r.from_value, r.to_value): r.step_count
           for r in step_counts(df, "g", [F.col("t"), F.col("rid")], "page", num_partitions=7).collect()}
    want = {}
    by = {}
    for g, t, rid, p in sorted(rows):
        by.setdefault(g, []).append(p)
    for pages in by.values():
        for a, b in zip(pages, pages[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want
    steps, visits = steps_and_visits(df, "g", [F.col("t"), F.col("rid")], "page", num_partitions=5)
    assert {(r.from_value, r.to_value): r.step_count for r in steps.collect()} == want
    counts = {}
    for _, _, _, p in rows:
        counts[p] = counts.get(p, 0) + 1
    assert dict((r.value, r.rows) for r in visits.collect()) == counts


def test_bucketed_aggregates(spark):
    rnd = random.Random(19)
    rows = [(rnd.choice(["oak", "elm", "fir"]), rnd.randrange(3), rnd.randrange(-50, 50)) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, bucket int, v int")
    buckets = {}
    for k, bucket, v in rows:
        buckets.setdefault(k, {}).setdefault(bucket, []).append(v)
    by_key = {k: list(b.values()) for k, b in buckets.items()}
    assert dict(combine_by_key(df, "k", "bucket", "v", 7).collect()) == {
        k: sum(7 + sum(vs) for vs in b) for k, b in by_key.items()}
    at_least = {k: sum(map(max, b)) for k, b in by_key.items()}
    assert dict(sum_of_bucket_max(df, "k", "bucket", "v").collect()) == at_least
    got = {r.k: (r.max_sum, r.min_sum) for r in sum_of_bucket_extrema(df, "k", "bucket", "v").collect()}
    assert got == {k: (at_least[k], sum(map(min, b))) for k, b in by_key.items()}


def test_fold_and_positional_buckets(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, "d")], "pos int, name string")
    b = df.withColumn("bucket", positional_bucket(F.col("pos"), F.lit(4), 2))
    assert fold_concat(b, "name", "pos", "bucket", "x").collect()[0][0] == "xxabxcd"
    ten = spark.range(10).select(positional_bucket(F.col("id"), F.lit(10), 4).alias("b"))
    assert [r.b for r in ten.orderBy(F.monotonically_increasing_id()).collect()] == [0, 0, 1, 1, 1, 2, 2, 3, 3, 3]


def test_sorted_values_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 5), (0, 2), (0, None)], "k int, v int")
    got = {r.k: (r.value_count, r.vals) for r in sorted_values(df, "k", "v").collect()}
    assert got == {1: (3, [3, 5, 5]), 0: (1, [2])}


def test_sorted_values_come_in_bounded_pieces(spark):
    values = {0: [7] * 95 + list(range(40)), 1: [3], None: [2, 2, 1]}
    df = spark.createDataFrame([(k, v) for k, of_key in values.items() for v in of_key], "k int, v int").repartition(5)
    rows = sorted_values(df, "k", "v", piece_values=10).collect()
    for k, of_key in values.items():
        pieces = sorted(r.vals for r in rows if r.k == k)
        assert {r.value_count for r in rows if r.k == k} == {len(of_key)}
        assert sorted(map(len, pieces)) == sorted([10] * (len(of_key) // 10) + [len(of_key) % 10] * (len(of_key) % 10 > 0))
        assert sorted(v for piece in pieces for v in piece) == sorted(of_key)
        assert all(a[-1] <= b[0] for a, b in zip(pieces, pieces[1:]))


def test_poisson_sample_is_reproducible_and_layout_free(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").alias("k"))
    a = sorted(r.k for r in poisson_sample(df, ["k"], 0.5, seed=11).collect())
    b = sorted(r.k for r in poisson_sample(df.repartition(13), ["k"], 0.5, seed=11).collect())
    assert a == b
    assert abs(len(a) - 0.5 * n) <= 6 * math.sqrt(0.5 * n)
    absent = 1 - len(set(a)) / n
    assert abs(absent - math.exp(-0.5)) <= 6 * math.sqrt(math.exp(-0.5) / n)


def test_splitting_rules(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,",), (",a",)], "s string")
    got = [r.x for r in df.select(jvm_split(F.col("s"), ",").alias("x")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"]]
    t = spark.createDataFrame([(" Lamp  lamp\tcafé 灯 x_1 ",)], "s string")
    assert t.select(space_tokens(F.col("s"))).collect()[0][0] == ["Lamp", "lamp\tcafé", "灯", "x_1"]
    assert t.select(word_tokens(F.col("s"))).collect()[0][0] == ["Lamp", "lamp", "caf", "x_1"]


def test_subtract_rows_keeps_duplicates_and_matches_nulls(spark):
    left = spark.createDataFrame([("tin",), ("tin",), ("zinc",), (None,), ("lead",)], "metal string")
    right = spark.createDataFrame([("lead",), (None,), ("gold",)], "metal string")
    assert sorted(r.metal for r in subtract_rows(left, right).collect()) == ["tin", "tin", "zinc"]
    both = union_all(left, right).groupBy("metal").count().collect()
    assert {r.metal: r["count"] for r in both} == {"tin": 2, "zinc": 1, None: 2, "lead": 2, "gold": 1}


def test_conform_binds_by_name(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(30, "Ann")], "age bigint, name string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    assert [tuple(r) for r in conform(df, schema).collect()] == [("Ann", 30)]


def test_range_partitions_follow_estimated_size(spark):
    from loomstat.operators.sizing import TARGET_PARTITION_BYTES, range_partitions
    small = spark.range(100)
    assert range_partitions(small) == spark.sparkContext.defaultParallelism
    big = spark.range(10 ** 10)  # estimated at 8 bytes per row; never executed
    assert range_partitions(big) == math.ceil(8 * 10 ** 10 / TARGET_PARTITION_BYTES)
