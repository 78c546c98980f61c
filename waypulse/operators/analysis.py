"""Week-over-week checkpoint analysis over the hourly window table.

The window emission log is written by an update-mode stream, so one
``window_id`` can appear several times; :func:`current_windows` keeps its
latest version. Versions of one id are not guaranteed to agree on their start,
so over the raw log the ids with any version in the range are found first, then
only their rows are reduced to the current version, and the range is applied to that. The upserted table (one row per id, partitioned by start
date) can be range-filtered directly, which prunes partitions at the scan;
pass ``upserted=True`` for it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.metrics import round_half_up, share_pct, state_score, trend_pct, verdict
from waypulse.functions.time import instant
from waypulse.operators.rollups import SIDES, STATES
from waypulse.schemas import COUNTER_COLUMNS

WINDOW_VALUE_COLUMNS = ["window_id", "start_time", "unit_minutes", "checkpoint", "city",
                        "total_count", "admin_count", *COUNTER_COLUMNS,
                        "last_enter_state", "last_exit_state", "emitted_at"]

SUM_COLUMNS = [*COUNTER_COLUMNS, "total_count", "admin_count"]


def _as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def in_range(col: Column, start, end) -> Column:
    return (col >= instant(start)) & (col < instant(end))


def current_windows(windows: DataFrame) -> DataFrame:
    """One row per ``window_id``: its latest emitted version.

    Latest means greatest ``emitted_at``, then the greatest counters, then
    the greatest last states (nulls lowest), so replays never change it.
    """
    rank_key = F.struct(
        "emitted_at", "total_count", "admin_count", *COUNTER_COLUMNS,
        "last_enter_state", "last_exit_state",
        *[c for c in WINDOW_VALUE_COLUMNS
          if c not in {"emitted_at", "total_count", "admin_count", "last_enter_state",
                       "last_exit_state", *COUNTER_COLUMNS}])
    return (windows.select(*WINDOW_VALUE_COLUMNS)
            .groupBy("window_id").agg(F.max(rank_key).alias("v"))
            .select(*[F.col(f"v.{c}").alias(c) for c in WINDOW_VALUE_COLUMNS]))


def scan_windows(windows: DataFrame, start, end, city: str | None = None,
                 upserted: bool = False) -> DataFrame:
    """Current windows whose start lies in ``[start, end)``, optionally one city."""
    wanted = in_range(F.col("start_time"), start, end)
    if upserted:
        current = windows.select(*WINDOW_VALUE_COLUMNS)
    else:
        seen = windows.where(wanted).select("window_id").distinct()
        current = current_windows(windows.join(seen, "window_id", "left_semi"))
    out = current.where(wanted)
    if city is not None:
        out = out.where(F.col("city") == F.lit(city))
    return out


def _range_windows(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    return scan_windows(windows, start, end, city, upserted).where(F.col("city").isNotNull())


def _with_side_totals(df: DataFrame, prefix: str = "") -> DataFrame:
    p = prefix
    return (df.withColumn(f"{p}total_enter", F.col(f"{p}open_enter") + F.col(f"{p}traffic_enter")
                          + F.col(f"{p}closed_enter"))
              .withColumn(f"{p}total_exit", F.col(f"{p}open_exit") + F.col(f"{p}traffic_exit")
                          + F.col(f"{p}closed_exit")))


TOTALS_COLUMNS = ["city", "checkpoint", *COUNTER_COLUMNS, "total_count", "total_enter",
                  "total_exit", "admin_count"]


def checkpoint_totals(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """Per (city, checkpoint): summed counters, side totals and admin count."""
    summed = (_range_windows(windows, start, end, city, upserted)
              .groupBy("city", "checkpoint")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in SUM_COLUMNS]))
    return _with_side_totals(summed).select(*TOTALS_COLUMNS)


def _two_period_sums(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """Current and previous-range sums in one scan and one aggregate.

    The previous range is as long as the current one and ends at ``start``.
    Checkpoints with no window in the current range are dropped.
    """
    s, e = _as_datetime(start), _as_datetime(end)
    prev_start = s - (e - s)
    both = _range_windows(windows, prev_start, e, city, upserted)
    cur = F.col("start_time") >= instant(s)
    aggs = [F.count_if(cur).alias("_n_cur")]
    for c in SUM_COLUMNS:
        aggs.append(F.coalesce(F.sum(F.when(cur, F.col(c))), F.lit(0)).cast("bigint").alias(c))
        aggs.append(F.coalesce(F.sum(F.when(~cur, F.col(c))), F.lit(0)).cast("bigint").alias(f"prev_{c}"))
    return (both.groupBy("city", "checkpoint").agg(*aggs)
            .where(F.col("_n_cur") > 0).drop("_n_cur"))


def compare_periods(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """Each checkpoint's six counters for the range and for the range before."""
    sums = _two_period_sums(windows, start, end, city, upserted)
    return sums.select("city", "checkpoint", *COUNTER_COLUMNS,
                       *[f"prev_{c}" for c in COUNTER_COLUMNS])


def pct_columns() -> list[Column]:
    cols = []
    for side in SIDES:
        for state in STATES:
            cols.append(share_pct(F.col(f"{state}_{side}"), F.col(f"total_{side}"))
                        .alias(f"{state}_{side}_pct"))
    return cols


def trend_columns() -> list[Column]:
    return [trend_pct(F.col(c), F.col(f"prev_{c}")).alias(f"{c}_trend") for c in COUNTER_COLUMNS]


def admin_columns() -> list[Column]:
    return [F.col("admin_count"),
            (F.col("total_enter") - F.col("admin_count")).cast("bigint").alias("non_admin_count"),
            (F.col("total_count") - F.col("admin_count")).cast("bigint").alias("non_admin_reports")]


def state_percentages(totals: DataFrame) -> DataFrame:
    return totals.select("city", "checkpoint", *pct_columns())


def state_trends(compared: DataFrame) -> DataFrame:
    return compared.select("city", "checkpoint", *trend_columns())


def admin_split(totals: DataFrame) -> DataFrame:
    return totals.select("city", "checkpoint", *admin_columns())


def series_points(current: DataFrame) -> DataFrame:
    """One point per (city, checkpoint, start): states of the longest window there.

    Among windows of equal length at one start, the most recently emitted
    (then the greatest window id) supplies the states. Null states read
    'Unknown'.
    """
    states = F.struct(F.coalesce(F.col("last_enter_state"), F.lit("Unknown")).alias("enter_state"),
                      F.coalesce(F.col("last_exit_state"), F.lit("Unknown")).alias("exit_state"))
    pick = F.struct("unit_minutes", "emitted_at", "window_id")
    return (current.groupBy("city", "checkpoint", "start_time")
            .agg(F.max_by(states, pick).alias("p"))
            .select("city", "checkpoint", "start_time",
                    F.col("p.enter_state").alias("enter_state"),
                    F.col("p.exit_state").alias("exit_state")))


def state_time_series(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """Per (city, checkpoint, start): last states of the longest window, Unknown for null."""
    return series_points(_range_windows(windows, start, end, city, upserted))


def nested_series(points: DataFrame) -> DataFrame:
    """Per (city, checkpoint): the points as one array ascending by start.

    A series holds at most one point per window start of the range, so its
    length is bounded by the range length, not by the data volume.
    """
    point = F.struct("start_time", "enter_state", "exit_state")
    return points.groupBy("city", "checkpoint").agg(F.sort_array(F.collect_list(point)).alias("series"))


def nest_time_series(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """Weekly side totals with the ordered hourly state series as one array."""
    cur = _range_windows(windows, start, end, city, upserted)
    totals = _with_side_totals(cur.groupBy("city", "checkpoint").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS]))
    return (totals.join(nested_series(series_points(cur)), ["city", "checkpoint"])
            .select("city", "checkpoint", "total_enter", "total_exit", "series"))


ANALYSIS_COLUMNS = ["city", "checkpoint", *COUNTER_COLUMNS, "total_count", "total_enter",
                    "total_exit", "admin_count", "non_admin_count", "non_admin_reports",
                    *[f"{s}_{side}_pct" for side in SIDES for s in STATES],
                    *[f"{c}_trend" for c in COUNTER_COLUMNS], "series"]


def checkpoint_analysis(windows: DataFrame, start, end, city=None, upserted: bool = False) -> DataFrame:
    """The weekly analysis per checkpoint against the previous range of equal length.

    Current and previous sums come from one scan and one conditional
    aggregate; the series is built from the current range's points and
    joined on (city, checkpoint).
    """
    s, e = _as_datetime(start), _as_datetime(end)
    prev_start = s - (e - s)
    both = _range_windows(windows, prev_start, e, city, upserted)
    cur = F.col("start_time") >= instant(s)
    aggs = [F.count_if(cur).alias("_n_cur")]
    for c in SUM_COLUMNS:
        aggs.append(F.coalesce(F.sum(F.when(cur, F.col(c))), F.lit(0)).cast("bigint").alias(c))
        aggs.append(F.coalesce(F.sum(F.when(~cur, F.col(c))), F.lit(0)).cast("bigint").alias(f"prev_{c}"))
    grouped = both.groupBy("city", "checkpoint").agg(*aggs).where(F.col("_n_cur") > 0)
    series = nested_series(series_points(both.where(cur)))
    with_totals = _with_side_totals(grouped).join(series, ["city", "checkpoint"])
    return with_totals.select(
        "city", "checkpoint", *COUNTER_COLUMNS, "total_count", "total_enter", "total_exit",
        *admin_columns(), *pct_columns(), *trend_columns(), "series")


def trend_verdicts(analysis: DataFrame) -> DataFrame:
    """Long form: one row per (city, checkpoint, state, side) with rounding and verdict."""
    entries = F.array(*[
        F.struct(F.lit(state).alias("state"), F.lit(side).alias("side"),
                 F.col(f"{state}_{side}_pct").alias("pct"), F.col(f"{state}_{side}_trend").alias("trend"))
        for state in STATES for side in SIDES])
    long = analysis.select("city", "checkpoint", F.inline(entries))
    return long.select("city", "checkpoint", "state", "side",
                       round_half_up(F.col("pct")).alias("pct_rounded"),
                       round_half_up(F.col("trend")).alias("trend_rounded"),
                       verdict(F.col("state"), F.col("trend")).alias("verdict"))


def rank_by_coverage(analysis: DataFrame) -> DataFrame:
    """Rank each city's analysed checkpoints by series length, most points first.

    The window runs per city over one row per checkpoint, a lexicon-sized set.
    """
    w = Window.partitionBy("city").orderBy(F.col("points").desc(), F.col("checkpoint").asc())
    return (analysis.select("city", "checkpoint", F.size("series").cast("bigint").alias("points"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def analysis_board(analysis: DataFrame) -> DataFrame:
    """Per (city, checkpoint, state, side): coverage rank, rounded values and verdict."""
    return trend_verdicts(analysis).join(rank_by_coverage(analysis), ["city", "checkpoint"]).select(
        "city", "checkpoint", "state", "side", "rank", "points",
        "pct_rounded", "trend_rounded", "verdict")


def state_scores(series: DataFrame) -> DataFrame:
    return series.select("city", "checkpoint", "start_time",
                         state_score(F.col("enter_state"), "Enter").alias("enter_score"),
                         state_score(F.col("exit_state"), "Exit").alias("exit_score"))
