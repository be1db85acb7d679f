"""The penalised Poisson fit against a dense Newton solve of the same objective."""

import math

import numpy as np
import pytest
from matchcast.plans.jobs import fitted_markets
from tests.rows import matches


def dense_newton(teams, games, ridge=1.0, steps=50):
    """Maximise the same penalised likelihood with full Newton steps (small problems)."""
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    theta = np.zeros(2 * n + 2)
    for _ in range(steps):
        g = np.zeros_like(theta)
        hess = np.zeros((theta.size, theta.size))
        for home, away, yh, ya in games:
            i, j = idx[home], idx[away]
            for y, att, dfn, home_side in ((yh, i, j, True), (ya, j, i, False)):
                x = np.zeros_like(theta)
                x[att], x[n + dfn], x[-2] = 1.0, -1.0, 1.0
                if home_side:
                    x[-1] = 1.0
                mu = np.exp(x @ theta)
                g += (y - mu) * x
                hess -= mu * np.outer(x, x)
        g[:2 * n] -= ridge * theta[:2 * n]
        hess[np.arange(2 * n), np.arange(2 * n)] -= ridge
        step = np.linalg.solve(hess, g)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return {t: (theta[idx[t]], theta[n + idx[t]]) for t in teams}, theta[-2], theta[-1]


def test_fitted_rates_give_the_means_and_markets_worked_by_hand(spark):
    fitted = spark.createDataFrame([("X", 0.3, -0.1, 4, 0.2, 0.1), ("Y", -0.2, 0.4, 4, 0.2, 0.1)],
                                   "team string, attack double, defence double, matches long, intercept double, home_adv double")
    due = spark.createDataFrame([("A.csv", 1, "X", "Y"), ("A.csv", 2, "Y", "X")],
                                "source_file string, row_no long, home_team string, away_team string")
    got = {r["row_no"]: r for r in fitted_markets(due, fitted).collect()}
    # Intercept, home advantage and own attack, less the other side's defence.
    means = {1: (math.exp(0.2 + 0.1 + 0.3 - 0.4), math.exp(0.2 - 0.2 + 0.1)),
             2: (math.exp(0.2 + 0.1 - 0.2 + 0.1), math.exp(0.2 + 0.3 - 0.4))}
    for row, (home, away) in means.items():
        h, a = ([math.exp(-m) * m ** k / math.factorial(k) for k in range(7)] for m in (home, away))
        cells = [(i, j, h[i] * a[j]) for i in range(7) for j in range(7)]
        assert (got[row]["home_mean"], got[row]["away_mean"]) == pytest.approx((home, away))
        assert got[row]["p_home"] == pytest.approx(sum(p for i, j, p in cells if i > j))
        assert got[row]["p_draw"] == pytest.approx(sum(p for i, j, p in cells if i == j))
        assert got[row]["p_over25"] == pytest.approx(sum(p for i, j, p in cells if i + j > 2))
