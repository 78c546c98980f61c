"""Dashboard arithmetic: shares, trends, rounding, verdicts and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(count: Column, total: Column) -> Column:
    """count / total * 100, or 0 when total is 0."""
    return F.when(total > 0, count.cast("double") / total.cast("double") * 100.0).otherwise(F.lit(0.0))


def trend_pct(current: Column, previous: Column) -> Column:
    """Percentage change of a count; from 0 it is 0 (still 0) or 100 (appeared)."""
    return (F.when(previous > 0,
                   (current.cast("double") - previous.cast("double")) / previous.cast("double") * 100.0)
            .when(current == 0, F.lit(0.0))
            .otherwise(F.lit(100.0)))


def round_half_up(x: Column) -> Column:
    """Round with halves toward +infinity (-2.5 -> -2), as a whole number."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def verdict(state: Column, trend: Column) -> Column:
    """Rising Open is better; rising Traffic or Closed is worse; 0 is unchanged."""
    good_when_rising = state == F.lit("open")
    return (F.when(trend == 0, F.lit("unchanged"))
            .when((trend > 0) == good_when_rising, F.lit("better"))
            .otherwise(F.lit("worse")))


def state_score(state: Column, side_suffix: str) -> Column:
    """Open 1.0, Traffic 0.5, anything else (Closed, Unknown) 0.0."""
    return (F.when(state == F.lit(f"Open_{side_suffix}"), F.lit(1.0))
            .when(state == F.lit(f"Traffic_{side_suffix}"), F.lit(0.5))
            .otherwise(F.lit(0.0)))
