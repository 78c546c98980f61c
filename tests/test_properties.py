"""Laws that hold on the stored tables: shares add up, partitioning does not matter."""

from __future__ import annotations

import os

from waypulse.operators import analysis, rollups, status
from waypulse.plans import catalog
from waypulse.sources.tables import read_table

from compare import spark_rows


def test_side_shares_sum_to_100_or_0(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for r in catalog.state_percentages(spark, tables).collect():
        for side in ("enter", "exit"):
            total = sum(getattr(r, f"{s}_{side}_pct") for s in ("open", "traffic", "closed"))
            assert abs(total - 100.0) < 1e-9 or total == 0.0


def test_state_counters_cover_each_side(spark, data_root):
    tables = os.path.join(data_root, "odd")
    reports = read_table(spark, tables, "reports").distinct()
    per = {(r.start_time, r.checkpoint): r for r in rollups.checkpoint_window_counts(reports).collect()}
    import pyspark.sql.functions as F
    sides = (reports.groupBy(rollups.floor_to_minutes(F.col("sent_time"), 60).alias("s"), "checkpoint")
             .agg(F.count_if(F.col("direction").isin("in", "both")).alias("enter"),
                  F.count_if(F.col("direction").isin("out", "both")).alias("exit")).collect())
    for r in sides:
        w = per[(r.s, r.checkpoint)]
        assert w.open_enter + w.traffic_enter + w.closed_enter == r.enter
        assert w.open_exit + w.traffic_exit + w.closed_exit == r.exit


def test_results_survive_repartitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    windows = read_table(spark, tables, "checkpoint_windows")
    reports = read_table(spark, tables, "reports")
    a = analysis.checkpoint_analysis(windows, catalog.WEEK_START, catalog.WEEK_END)
    b = analysis.checkpoint_analysis(windows.repartition(7, "checkpoint"), catalog.WEEK_START, catalog.WEEK_END)
    assert spark_rows(a) == spark_rows(b)
    c = status.current_status(reports, catalog.AS_OF)
    d = status.current_status(reports.repartition(5).sortWithinPartitions("report_id"), catalog.AS_OF)
    assert spark_rows(c) == spark_rows(d)
