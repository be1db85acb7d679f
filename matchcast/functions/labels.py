"""Text labels for export and their inverse, and confidence tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIT_MARK = "✅"    # check mark shown for a verdict that came true
MISS_MARK = "❌"   # cross shown for a verdict that did not
STAR = "⭐"        # star that opens the pick line of a card

# Confidence tier thresholds for a stated probability.
HIGH_TIER = 0.75
MEDIUM_TIER = 0.55


def whole_percent(p: Column) -> Column:
    """p * 100 rounded half to even to an int (0.125 gives 12)."""
    return F.bround(p * 100, 0).cast("int")


def mark(hit: Column) -> Column:
    return F.when(hit, F.lit(HIT_MARK)).otherwise(F.lit(MISS_MARK))


def verdict_label(hit: Column, p: Column, pick: Column | None = None) -> Column:
    """'✅ (74%)', or with a pick in front: '1X ✅ (66%)'."""
    body = F.concat(mark(hit), F.lit(" ("), whole_percent(p).cast("string"), F.lit("%)"))
    if pick is None:
        return body
    return F.concat(pick, F.lit(" "), body)


def score_text(home_goals: Column, away_goals: Column) -> Column:
    return F.concat(home_goals.cast("string"), F.lit(" - "), away_goals.cast("string"))


def tier(p: Column, high: float = HIGH_TIER, medium: float = MEDIUM_TIER) -> Column:
    """'high', 'medium' or 'low' (a null probability is low)."""
    return (F.when(p >= F.lit(high), F.lit("high"))
            .when(p >= F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def verdict_hit(label: Column) -> Column:
    """True for a hit mark, false for a miss mark alone, else null."""
    return (F.when(label.contains(HIT_MARK), F.lit(True))
            .when(label.contains(MISS_MARK), F.lit(False)))


def verdict_percent(label: Column) -> Column:
    """The whole percent between '(' and '%)', or null."""
    digits = F.regexp_extract(label, r"\(([0-9]+)%\)", 1)
    return F.when(digits != "", digits.try_cast("int"))
