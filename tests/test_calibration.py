"""The learned calibration map brings stated probabilities to observed rates."""

import random

import pytest

from matchcast.operators.backtest import calibrate_markets

HIST = ("league string, p_pick double, hit_pick boolean, p_over15 double, hit_over15 boolean, "
        "p_over25 double, hit_over25 boolean, p_btts double, hit_btts boolean")
PRED = ("source_file string, row_no long, pick string, p_1x double, p_x2 double, "
        "p_over15 double, p_over25 double, p_btts double")


def test_overconfident_history_is_pulled_down_and_helps_held_out_rows(spark):
    rnd = random.Random(11)
    # Made-up graded history: stated 0.8 comes true half the time, 0.3 a fifth of the time.
    def rows(n):
        out = []
        for _ in range(n):
            p = rnd.choice([0.3, 0.8])
            rate = 0.5 if p == 0.8 else 0.2
            hits = [rnd.random() < rate for _ in range(4)]
            out.append(("L", p, hits[0], p, hits[1], p, hits[2], p, hits[3]))
        return out
    train, held_out = rows(4000), rows(2000)
    history = spark.createDataFrame(train, HIST)
    pred = spark.createDataFrame([(f"f{i}", i, "1X", r[1], 0.1, r[1], r[1], r[1])
                                  for i, r in enumerate(held_out)], PRED)
    got = {(r["row_no"], r["market"]): r["p_calibrated"]
           for r in calibrate_markets(history, pred).collect()}
    raw_brier = cal_brier = 0.0
    for i, r in enumerate(held_out):
        for m, hit in (("over15", r[4]), ("btts", r[8])):
            raw_brier += (r[1] - hit) ** 2
            cal_brier += (got[(i, m)] - hit) ** 2
    assert cal_brier < raw_brier
    high = [got[(i, "over15")] for i, r in enumerate(held_out) if r[1] == 0.8]
    assert sum(high) / len(high) == pytest.approx(0.5, abs=0.05)


def test_without_graded_rows_there_is_no_map(spark):
    pred = spark.createDataFrame([("f", 1, "1X", 0.6, 0.4, 0.5, 0.5, None)], PRED)
    got = {r["market"]: (r["p"], r["p_calibrated"]) for r in calibrate_markets(spark.createDataFrame([], HIST), pred).collect()}
    assert got == {"double_chance": (0.6, None), "over15": (0.5, None), "over25": (0.5, None), "btts": (None, None)}


def test_map_is_linear_between_bins_and_flat_outside(spark):
    # Ten graded rows at 0.3 with two hits, ten at 0.5 with six.
    history = [("L", *[p, i < hits] * 4) for p, hits in ((0.3, 2), (0.5, 6)) for i in range(10)]
    pred = [("f", i, "X2", 0.0, p, p, p, p) for i, p in enumerate([0.1, 0.3, 0.35, 0.5, 0.9])]
    got = calibrate_markets(spark.createDataFrame(history, HIST), spark.createDataFrame(pred, PRED)).collect()
    assert len(got) == 20
    for r in got:
        assert r["p_calibrated"] == pytest.approx([0.2, 0.2, 0.3, 0.6, 0.6][r["row_no"]])
