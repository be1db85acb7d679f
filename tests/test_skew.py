"""Salted lookups give exactly the plain join's result, hot keys included."""

from pyspark.sql import functions as F

from matchcast.operators.skew import hot_keys, salted_lookup
from matchcast.sources.tables import spread


def test_salted_equals_plain_join(spark):
    # One key carries most rows; a low threshold makes it hot in this small test.
    big = spark.range(5000).select(
        F.col("id").alias("row_no"),
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 37).cast("string"))).alias("team"))
    table = big.groupBy("team").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "value", F.length("team") * 10 + F.col("n") % 7)
    table = table.unionByName(spark.createDataFrame([("absent", 1, 5)], "team string, n long, value long"))
    hot = hot_keys(table, ["team"], "n", hot_rows=500).collect()
    assert [(r["team"], r["_salts"]) for r in hot] == [("hot", 7)]
    got = salted_lookup(big, table, ["team"], "n", ["row_no"], hot_rows=500)
    plain = big.join(table.drop("n"), "team", "left")
    assert sorted(map(tuple, got.select("row_no", "team", "value").collect())) == sorted(
        map(tuple, plain.select("row_no", "team", "value").collect()))


def test_salted_ratings_equal_plain(spark, small):
    from matchcast.operators import skew
    from matchcast.operators.matches import load_fixtures
    from matchcast.plans.predictions import rate
    from matchcast.sources.tables import read_fixtures
    m = load_fixtures(read_fixtures(spark, small))
    old = skew.HOT_ROWS
    try:
        skew.HOT_ROWS = 20
        salted = rate(m, "cumulative", salt_hot_keys=True)
    finally:
        skew.HOT_ROWS = old
    cols = ["source_file", "row_no", "home_units", "away_units"]
    assert sorted(map(tuple, salted.select(*cols).collect())) == sorted(
        map(tuple, rate(m, "cumulative").select(*cols).collect()))


def test_hot_list_is_bounded_by_the_rows(spark):
    table = spark.range(1000).select(F.col("id").cast("string").alias("team"),
                                     F.col("id").alias("n"))
    found = hot_keys(table, ["team"], "n", hot_rows=900).collect()
    assert {r["team"] for r in found} == {str(i) for i in range(901, 1000)}
    assert len(found) <= sum(range(1000)) / 900


def test_only_scans_of_few_partitions_are_shuffled(spark):
    slots = spark.sparkContext.defaultParallelism
    for partitions in {max(slots - 1, 1), slots, (slots + 1) // 2}:
        rows = spark.range(0, 100, 1, partitions)
        assert spread(rows, ["id"]) is rows
    one = spark.range(0, 100, 1, 1)
    assert spread(one, ["id"]).rdd.getNumPartitions() == (slots if slots > 2 else 1)
