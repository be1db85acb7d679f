"""The truncated Poisson grid: known values and the laws the markets obey."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from matchcast.operators.model import (double_chance, market_probabilities, most_likely_score,
                                       score_grid)

# Units of the two sides and the expected markets, worked from the formula.
KNOWN = [
    (120, 120, 0.361438, 0.276622, 0.361438, 0.691057, 0.429789, 0.487979, 0.999498),
    (140, 125, 0.404128, 0.260136, 0.334794, 0.741181, 0.493107, 0.536864, 0.999058),
    (130, 165, 0.301790, 0.241260, 0.454960, 0.791268, 0.563524, 0.586278, 0.998009),
    (300, 300, 0.383994, 0.166117, 0.383994, 0.916754, 0.872137, 0.840347, 0.934106),
    (590, 320, 0.398754, 0.086036, 0.109801, 0.593464, 0.588840, 0.566717, 0.594591),
    (850, 850, 0.023079, 0.019469, 0.023079, 0.065626, 0.065620, 0.065523, 0.065627),
]
COLS = ["p_home", "p_draw", "p_away", "p_over15", "p_over25", "p_btts", "grid_mass"]


def _rated(spark, pairs):
    rows = [("f.csv", i, h, a) for i, (h, a) in enumerate(pairs)]
    return spark.createDataFrame(rows, "source_file string, row_no long, home_units long, "
                                       "away_units long")


def brute(h, a, n=7):
    ph = [math.exp(-h) * h ** k / math.factorial(k) for k in range(n)]
    pa = [math.exp(-a) * a ** k / math.factorial(k) for k in range(n)]
    cells = [(i, j, ph[i] * pa[j]) for i in range(n) for j in range(n)]
    return {
        "p_home": sum(p for i, j, p in cells if i > j),
        "p_draw": sum(p for i, j, p in cells if i == j),
        "p_away": sum(p for i, j, p in cells if i < j),
        "p_over15": sum(p for i, j, p in cells if i + j >= 2),
        "p_over25": sum(p for i, j, p in cells if i + j >= 3),
        "p_btts": sum(p for i, j, p in cells if i >= 1 and j >= 1),
        "grid_mass": sum(p for _, _, p in cells),
    }


def test_known_values(spark):
    got = market_probabilities(_rated(spark, [(k[0], k[1]) for k in KNOWN])).orderBy(
        "row_no").collect()
    for row, want in zip(got, KNOWN):
        for c, v in zip(COLS, want[2:]):
            assert row[c] == pytest.approx(v, abs=5e-7), (want[:2], c)


def test_matches_brute_force_and_laws(spark):
    pairs = [(h, a) for h in range(120, 900, 35) for a in range(120, 900, 55)]
    got = market_probabilities(_rated(spark, pairs)).collect()
    for row in got:
        want = brute(row["home_units"] / 100, row["away_units"] / 100)
        for c in COLS:
            assert row[c] == pytest.approx(want[c], rel=1e-12, abs=1e-15)
        assert row["p_home"] + row["p_draw"] + row["p_away"] == pytest.approx(row["grid_mass"])
        assert row["grid_mass"] <= 1
        assert row["p_over15"] >= row["p_over25"] and row["p_over15"] >= row["p_btts"]


def test_normalised_markets_of_very_high_ratings(spark):
    rated = _rated(spark, [(90_000, 70_000), (120_000, 120), (140, 125)])
    for r in market_probabilities(rated, normalize=True).collect():
        h, a = ([Fraction(units, 100) ** k / math.factorial(k) for k in range(7)] for units in (r["home_units"], r["away_units"]))
        cells = [(i, j, h[i] * a[j] / (sum(h) * sum(a))) for i in range(7) for j in range(7)]
        want = {"p_home": sum(p for i, j, p in cells if i > j), "p_draw": sum(p for i, j, p in cells if i == j),
                "p_away": sum(p for i, j, p in cells if i < j), "p_over15": sum(p for i, j, p in cells if i + j >= 2),
                "p_over25": sum(p for i, j, p in cells if i + j >= 3), "p_btts": sum(p for i, j, p in cells if i and j)}
        assert {m: r[m] for m in want} == pytest.approx({m: float(p) for m, p in want.items()}, rel=1e-12)


def test_swapping_ratings_swaps_home_and_away(spark):
    a = market_probabilities(_rated(spark, [(165, 130)])).first()
    b = market_probabilities(_rated(spark, [(130, 165)])).first()
    assert a["p_home"] == pytest.approx(b["p_away"], rel=1e-14)
    for c in ("p_draw", "p_over15", "p_over25", "p_btts"):
        assert a[c] == pytest.approx(b[c], rel=1e-14)


def test_long_grid_sums_to_the_markets(spark):
    rated = _rated(spark, [(140, 125), (590, 320)])
    grid = score_grid(rated).groupBy("source_file", "row_no").agg(
        F.sum(F.when(F.col("home_goals") > F.col("away_goals"), F.col("p"))).alias("home"),
        F.sum("p").alias("mass"), F.count("*").alias("cells"))
    markets = market_probabilities(rated)
    for row in grid.join(markets, ["source_file", "row_no"]).collect():
        assert row["cells"] == 49
        assert row["home"] == pytest.approx(row["p_home"], rel=1e-12)
        assert row["mass"] == pytest.approx(row["grid_mass"], rel=1e-12)


def test_pick_follows_units_and_ties_go_home(spark):
    rows = double_chance(market_probabilities(_rated(spark, [(120, 120), (130, 165),
                                                            (165, 130)]))).orderBy("row_no")
    picks = [(r["pick"], r["p_pick"] == max(r["p_1x"], r["p_x2"])) for r in rows.collect()]
    assert picks == [("1X", True), ("X2", True), ("1X", True)]


def test_most_likely_score_breaks_ties_to_fewer_goals(spark):
    # Equal ratings of 1.0 make 0-0, 0-1, 1-0 and 1-1 equally likely.
    got = most_likely_score(_rated(spark, [(100, 100), (300, 120)])).orderBy("row_no").collect()
    assert (got[0]["home_goals"], got[0]["away_goals"]) == (0, 0)
    assert got[0]["p"] == pytest.approx(math.exp(-2.0))
    assert (got[1]["home_goals"], got[1]["away_goals"]) == (2, 1)


def test_grid_size_is_bounded(spark):
    with pytest.raises(ValueError):
        market_probabilities(_rated(spark, [(120, 120)]), max_goals=21)


def test_most_likely_score_equals_a_search_of_the_grid(spark):
    rated = spark.range(3000).select(F.lit("A.csv").alias("source_file"), F.col("id").alias("row_no"),
                                     (120 + F.col("id") % 61 * 5).alias("home_units"), (120 + F.col("id") % 47 * 5).alias("away_units"))
    cells = {}
    for r in score_grid(rated).collect():
        cells.setdefault(r["row_no"], []).append((-round(r["p"], 12), r["home_goals"], r["away_goals"]))
    got = {r["row_no"]: (r["home_goals"], r["away_goals"]) for r in most_likely_score(rated).collect()}
    assert got == {i: min(found)[1:] for i, found in cells.items()}


def test_generated_code_is_small_enough_to_be_compiled(spark):
    import io
    import re
    from contextlib import redirect_stdout
    rated = spark.range(10).selectExpr("'A.csv' as source_file", "id as row_no", "id + 120 as home_units", "id * 3 + 120 as away_units")
    text = io.StringIO()
    with redirect_stdout(text):
        most_likely_score(rated).explain("codegen")
    # The JVM only interprets methods of over 8000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))) < 8000
