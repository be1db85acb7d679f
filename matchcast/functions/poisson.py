"""Poisson goal model as column expressions.

A match is modelled as two independent Poisson goal counts, one per side, with
the side's rating as the mean. Markets are sums over the truncated score grid
0..max_goals for each side; the grid is never renormalised by default, so the
mass beyond the grid is simply missing from every market.

The sums are unrolled into plain arithmetic on fourteen per-side terms, which
keeps the whole model inside whole-stage code generation: no explode, no
higher-order lambda and no Python.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_GOALS = 6
# Probability used for every goal count when a mean is not positive.
NON_POSITIVE_MEAN_P = 0.001
# Factorials above 20 overflow a long; the unrolled form also grows quadratically.
LARGEST_GRID = 20

MARKETS = ["p_home", "p_draw", "p_away", "p_over15", "p_over25", "p_btts"]


def _check(max_goals: int) -> None:
    if not 0 <= max_goals <= LARGEST_GRID:
        raise ValueError(f"max_goals must be between 0 and {LARGEST_GRID}")


def poisson_p(mean: Column, k: int) -> Column:
    """P(X = k) for X ~ Poisson(mean); the fixed floor when mean <= 0."""
    value = F.exp(-mean)
    if k > 0:
        value = value * (mean if k == 1 else F.pow(mean, F.lit(float(k))))
    if k > 1:
        value = value / F.lit(float(math.factorial(k)))
    return F.when(mean <= 0, F.lit(NON_POSITIVE_MEAN_P)).otherwise(value)


def _sum(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(0.0)
    return reduce(lambda acc, c: acc + c, cols)


def grid_markets(home_terms: list[Column], away_terms: list[Column]) -> dict[str, Column]:
    """The six market sums and the grid mass from per-side Poisson terms.

    Each market is a sum of grid cells h[i] * a[j]; grouping the cells by one
    side factors the sums into running totals of the other side, e.g. the
    home win cells (i > j) add up to sum_i h[i] * (a[0] + ... + a[i-1]).
    Every market is built by adding cells, never by subtracting from another.
    """
    n = len(home_terms)
    h, a = home_terms, away_terms

    def prefix(terms):
        out, acc = [], None
        for t in terms:
            acc = t if acc is None else acc + t
            out.append(acc)
        return out

    def suffix(terms):
        return list(reversed(prefix(list(reversed(terms)))))

    hp, ap = prefix(h), prefix(a)
    hs, as_ = suffix(h), suffix(a)

    def over(goals: int) -> Column:
        # Home i goals need at least goals - i away goals.
        parts = []
        for i in range(n):
            k = max(goals - i, 0)
            if k < n:
                parts.append(h[i] * as_[k])
        return _sum(parts)

    return {
        "p_home": _sum([h[i] * ap[i - 1] for i in range(1, n)]),
        "p_draw": _sum([h[i] * a[i] for i in range(n)]),
        "p_away": _sum([a[j] * hp[j - 1] for j in range(1, n)]),
        "p_over15": over(2),
        "p_over25": over(3),
        "p_btts": hs[1] * as_[1] if n > 1 else F.lit(0.0),
        "grid_mass": hp[-1] * ap[-1],
    }


def with_markets(df, home_mean: Column, away_mean: Column, max_goals: int = MAX_GOALS,
                 prefix: str = "_pz"):
    """Add p_home .. p_btts and grid_mass to df for the two mean columns."""
    _check(max_goals)
    ks = range(max_goals + 1)
    # Null means are sorted out once at the end instead of in every sum: without a test for
    # null in each step the generated code stays small enough for the JVM to compile it.
    known, means = f"{prefix}known", {"h": home_mean, "a": away_mean}
    staged = df.withColumns({known: home_mean.isNotNull() & away_mean.isNotNull(),
                             **{f"{prefix}{side}": F.coalesce(mean, F.lit(0.0)) for side, mean in means.items()}})
    terms = {f"{prefix}{side}{k}": F.coalesce(poisson_p(F.col(f"{prefix}{side}"), k), F.lit(0.0))
             for side in means for k in ks}
    staged = staged.withColumns(terms)
    markets = grid_markets([F.col(f"{prefix}h{k}") for k in ks],
                           [F.col(f"{prefix}a{k}") for k in ks])
    return staged.withColumns({m: F.when(F.col(known), p) for m, p in markets.items()}).drop(
        *terms, known, *[f"{prefix}{side}" for side in means])


def _relative_terms(mean: Column, max_goals: int) -> list[Column]:
    """Poisson terms of one side up to a common factor, which cancels in a share.

    exp(-mean) is left out: for means of hundreds of goals it is smaller than any
    double. Terms are relative to the largest count, so that powers of a large mean stay small.
    """
    scale = F.greatest(mean, F.lit(1.0))
    return [F.when(mean <= 0, F.lit(1.0)).otherwise(
        F.pow(mean / scale, F.lit(float(k))) * F.pow(scale, F.lit(float(k - max_goals))) / F.lit(float(math.factorial(k))))
        for k in range(max_goals + 1)]


def outcome_shares(home_mean: Column, away_mean: Column, max_goals: int = MAX_GOALS) -> tuple[Column, Column, Column]:
    """Home win, draw and away win as shares of the grid's total mass, however small that is."""
    _check(max_goals)
    grid = grid_markets(_relative_terms(home_mean, max_goals), _relative_terms(away_mean, max_goals))
    return tuple(grid[name] / grid["grid_mass"] for name in ("p_home", "p_draw", "p_away"))


def with_market_shares(df, home_mean: Column, away_mean: Column, max_goals: int = MAX_GOALS,
                       prefix: str = "_ps"):
    """Add p_home .. p_btts as shares of the grid's total mass, however small that is."""
    _check(max_goals)
    terms = {f"{prefix}{side}{k}": term for side, mean in (("h", home_mean), ("a", away_mean))
             for k, term in enumerate(_relative_terms(mean, max_goals))}
    grid = grid_markets(*[[F.col(f"{prefix}{side}{k}") for k in range(max_goals + 1)] for side in "ha"])
    return df.withColumns(terms).withColumns({m: grid[m] / grid["grid_mass"] for m in MARKETS}).drop(*terms)
