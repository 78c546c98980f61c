"""Hourly event-time rollups of reports.

Reports may be replayed (exact copies of one ``report_id``). Batch rollups
count each report once: a partially aggregated distinct on ``report_id``
collapses copies before the rollup's own aggregate, so a hot checkpoint or
hour is spread over many tasks in both steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import floor_to_minutes, window_id_expr
from waypulse.lexicon import Lexicon
from waypulse.schemas import COUNTER_COLUMNS

ENTER_DIRECTIONS = ("in", "both")
EXIT_DIRECTIONS = ("out", "both")

# Status code -> the state name used by rollups ('manned' counts as Open).
STATE_OF_STATUS = {"open": "Open", "manned": "Open", "traffic": "Traffic", "closed": "Closed"}
STATES = ("open", "traffic", "closed")
SIDES = ("enter", "exit")

WINDOW_TABLE_COLUMNS = ["window_id", "start_time", "unit_minutes", "checkpoint", "city",
                        "total_count", "admin_count", *COUNTER_COLUMNS,
                        "last_enter_state", "last_exit_state"]


def distinct_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per ``report_id``, keeping ``report_id`` and ``columns`` (all when none given).

    Rows sharing a report id are exact copies, so a ``distinct`` over the id
    and the columns a query needs is the same as de-duplicating on the id; it
    plans as a hash aggregate on grouping keys (map-side combine, no sort),
    and the scan reads only those columns.
    """
    if not columns:
        return reports.distinct()
    return reports.select("report_id", *[c for c in columns if c != "report_id"]).distinct()


COUNT_INPUT = ("sent_time", "checkpoint", "city", "is_admin", "status", "direction")
LAST_STATE_INPUT = ("sent_time", "group_name", "message_id", "pos", "checkpoint", "status", "direction")


def is_enter(direction: Column) -> Column:
    return direction.isin(*ENTER_DIRECTIONS)


def is_exit(direction: Column) -> Column:
    return direction.isin(*EXIT_DIRECTIONS)


def state_name(status: Column) -> Column:
    expr = None
    for code, state in STATE_OF_STATUS.items():
        expr = F.when(status == code, F.lit(state)) if expr is None else expr.when(status == code, F.lit(state))
    return expr


def newest_order_key() -> Column:
    """Report recency: (sent_time, group_name, message_id, pos)."""
    return F.struct("sent_time", "group_name", "message_id", "pos")


def counter_aggs() -> list[Column]:
    """Totals, admin count and the six side/state counters."""
    st = state_name(F.col("status"))
    enter, exit_ = is_enter(F.col("direction")), is_exit(F.col("direction"))
    aggs = [F.count(F.lit(1)).alias("total_count"),
            F.count_if(F.col("is_admin")).alias("admin_count")]
    for side, cond in (("enter", enter), ("exit", exit_)):
        for state in STATES:
            aggs.append(F.count_if(cond & (st == state.capitalize())).alias(f"{state}_{side}"))
    return aggs


def last_state_aggs() -> list[Column]:
    """Label of the newest report on each side, null for a side without one."""
    st = state_name(F.col("status"))
    key = newest_order_key()
    return [
        F.max_by(F.concat(st, F.lit("_Enter")), F.when(is_enter(F.col("direction")), key))
        .alias("last_enter_state"),
        F.max_by(F.concat(st, F.lit("_Exit")), F.when(is_exit(F.col("direction")), key))
        .alias("last_exit_state"),
    ]


def checkpoint_window_counts(reports: DataFrame, minutes: int = 60) -> DataFrame:
    """Per window and checkpoint: city, totals, admin count, six counters."""
    start = floor_to_minutes(F.col("sent_time"), minutes).alias("start_time")
    return (distinct_reports(reports, *COUNT_INPUT)
            .groupBy(start, "checkpoint")
            .agg(F.min("city").alias("city"), *counter_aggs())
            .select("start_time", "checkpoint", "city", "total_count", "admin_count", *COUNTER_COLUMNS))


def window_last_state(reports: DataFrame, minutes: int = 60) -> DataFrame:
    """Per window and checkpoint: the newest enter-side and exit-side state."""
    start = floor_to_minutes(F.col("sent_time"), minutes).alias("start_time")
    return (distinct_reports(reports, *LAST_STATE_INPUT)
            .groupBy(start, "checkpoint").agg(*last_state_aggs()))


def window_keys(windows: DataFrame, minutes: int = 60) -> DataFrame:
    """Add ``window_id`` and ``unit_minutes`` to (start_time, checkpoint) rows."""
    return windows.select(
        "start_time", "checkpoint",
        window_id_expr(F.col("start_time"), minutes, F.col("checkpoint")).alias("window_id"),
        F.lit(minutes).cast("int").alias("unit_minutes"))


def checkpoint_windows(reports: DataFrame, minutes: int = 60, dedup: bool = True) -> DataFrame:
    """The full checkpoint window table in one aggregate (counters and last states).

    ``dedup=False`` counts replayed copies with multiplicity, as a stream
    that never merges copies does.
    """
    src = distinct_reports(reports) if dedup else reports
    start = floor_to_minutes(F.col("sent_time"), minutes).alias("start_time")
    agg = src.groupBy(start, "checkpoint").agg(
        F.min("city").alias("city"), *counter_aggs(), *last_state_aggs())
    return agg.select(
        window_id_expr(F.col("start_time"), minutes, F.col("checkpoint")).alias("window_id"),
        "start_time", F.lit(minutes).cast("int").alias("unit_minutes"), "checkpoint", "city",
        "total_count", "admin_count", *COUNTER_COLUMNS, "last_enter_state", "last_exit_state")


def declared_members(lex: Lexicon) -> list[tuple[str, str]]:
    """(dimension, value) of every declared lexicon member, in a stable order."""
    members = [("checkpoint", cp) for cp in lex.checkpoints]
    members += [("city", c) for c in lex.cities]
    members += [("status", s) for s in lex.status_codes]
    members += [("direction", d) for d in lex.direction_codes]
    members += [("group", g) for g in lex.groups]
    return members


DIMENSION_COLUMN = {"checkpoint": "checkpoint", "city": "city", "status": "status",
                    "direction": "direction", "group": "group_name"}


def member_count_aggs(lex: Lexicon) -> tuple[list[Column], list[tuple[str, str, str]]]:
    """Conditional counts for the totals and every declared member.

    Generated aggregate names are positional (``c0`` ...) because member
    values hold spaces and non-Latin text.
    """
    aggs = [F.count(F.lit(1)).alias("c_all"), F.count_if(F.col("is_admin")).alias("c_admin")]
    layout = [("total", "all", "c_all"), ("total", "admin", "c_admin")]
    for i, (dim, value) in enumerate(declared_members(lex)):
        name = f"c{i}"
        aggs.append(F.count_if(F.col(DIMENSION_COLUMN[dim]) == F.lit(value)).alias(name))
        layout.append((dim, value, name))
    return aggs, layout


def unpivot_members(wide: DataFrame, keys: list[str], layout) -> DataFrame:
    """Wide member counters -> long (dimension, value, n) rows."""
    entries = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.lit(value).alias("value"),
                 F.col(name).cast("bigint").alias("n"))
        for dim, value, name in layout])
    return wide.select(*keys, F.inline(entries))


def window_counts(reports: DataFrame, lex: Lexicon, minutes: int = 60) -> DataFrame:
    """Per window: totals and a zero-filled count for every declared member, long form."""
    aggs, layout = member_count_aggs(lex)
    start = floor_to_minutes(F.col("sent_time"), minutes).alias("start_time")
    wide = distinct_reports(reports, *COUNT_INPUT, "group_name").groupBy(start).agg(*aggs)
    long = unpivot_members(wide, ["start_time"], layout)
    return long.select(
        window_id_expr(F.col("start_time"), minutes).alias("window_id"),
        "start_time", F.lit(minutes).cast("int").alias("unit_minutes"),
        "dimension", "value", "n")
