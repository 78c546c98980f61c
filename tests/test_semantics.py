"""Hand-worked cases for rollups, analysis, status, ranking and prediction features."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from waypulse.operators import analysis, ingest, predict, rollups, status
from waypulse.operators.ranking import rank_newest_first

REPORT_SCHEMA = ("report_id string, group_name string, message_id long, pos int, sent_time timestamp, "
                 "is_admin boolean, checkpoint string, city string, status string, direction string")

CASE = [  # time, checkpoint, status, direction, admin
    ("07:10", "A", "open", "both", False), ("07:40", "A", "closed", "in", False),
    ("08:05", "A", "open", "both", True), ("08:20", "A", "traffic", "in", False),
    ("08:30", "B", "manned", "out", True), ("08:50", "A", "closed", "out", False),
    ("09:00", "A", "open", "in", False),
]


def _reports(spark, rows=CASE, copies=1):
    out = []
    for i, (t, cp, st, d, adm) in enumerate(rows):
        h, m = map(int, t.split(":"))
        out.append((f"g1-{i}-0", "g1", i, 0, datetime(2024, 1, 1, h, m), adm, cp, "C", st, d))
    return spark.createDataFrame(out * copies, REPORT_SCHEMA)


def test_hourly_windows(spark):
    got = {(r.start_time.hour, r.checkpoint): r for r in
           rollups.checkpoint_windows(_reports(spark, copies=2)).collect()}
    a8 = got[(8, "A")]
    assert a8.window_id == "2024-01-01T08:00:00Z_1 hour_A"
    assert (a8.total_count, a8.admin_count) == (3, 1)
    assert (a8.open_enter, a8.traffic_enter, a8.closed_enter) == (1, 1, 0)
    assert (a8.open_exit, a8.traffic_exit, a8.closed_exit) == (1, 0, 1)
    assert (a8.last_enter_state, a8.last_exit_state) == ("Traffic_Enter", "Closed_Exit")
    assert (got[(7, "A")].last_enter_state, got[(7, "A")].last_exit_state) == ("Closed_Enter", "Open_Exit")
    assert (got[(8, "B")].last_enter_state, got[(8, "B")].last_exit_state) == (None, "Open_Exit")
    assert (got[(9, "A")].last_enter_state, got[(9, "A")].last_exit_state) == ("Open_Enter", None)


def test_analysis_against_previous_hour(spark):
    windows = rollups.checkpoint_windows(_reports(spark)).withColumn("emitted_at", F.current_timestamp())
    res = {r.checkpoint: r for r in analysis.checkpoint_analysis(
        windows, "2024-01-01T08:00:00Z", "2024-01-01T09:00:00Z").collect()}
    a, b = res["A"], res["B"]
    assert (a.open_enter_pct, a.traffic_enter_pct, a.closed_enter_pct) == (50.0, 50.0, 0.0)
    assert (a.open_exit_pct, a.traffic_exit_pct, a.closed_exit_pct) == (50.0, 0.0, 50.0)
    assert (a.open_enter_trend, a.traffic_enter_trend, a.closed_enter_trend) == (0.0, 100.0, -100.0)
    assert (a.open_exit_trend, a.traffic_exit_trend, a.closed_exit_trend) == (0.0, 0.0, 100.0)
    assert (a.admin_count, a.non_admin_count, a.non_admin_reports) == (1, 1, 2)
    assert (b.open_exit_pct, b.open_exit_trend, b.non_admin_count, b.non_admin_reports) == (100.0, 100.0, -1, 0)
    assert [p.exit_state for p in b.series] == ["Open_Exit"]
    verdicts = analysis.trend_verdicts(analysis.checkpoint_analysis(
        windows, "2024-01-01T08:00:00Z", "2024-01-01T09:00:00Z"))
    v = {(r.checkpoint, r.state, r.side): r.verdict for r in verdicts.collect()}
    assert v[("A", "traffic", "enter")] == "worse" and v[("A", "closed", "enter")] == "better"
    assert v[("A", "open", "enter")] == "unchanged"


def test_current_status_keeps_manned(spark):
    rows = {r.checkpoint: r for r in status.current_status(
        _reports(spark), "2024-01-01T09:30:00Z").collect()}
    assert (rows["A"].enter_status, rows["A"].enter_time.hour) == ("open", 9)
    assert (rows["A"].exit_status, rows["A"].exit_time.minute) == ("closed", 50)
    assert (rows["B"].enter_status, rows["B"].exit_status) == (None, "manned")


def test_round_half_up(spark):
    from waypulse.functions.metrics import round_half_up
    df = spark.createDataFrame([(-2.5,), (2.5,), (-0.4,), (49.99,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [-2, 3, 0, 50]


def test_distributed_rank_equals_row_number(spark):
    rnd = random.Random(3)
    base = datetime(2025, 3, 1)
    rows = [(rnd.choice("abc"), base + timedelta(seconds=rnd.randint(0, 50), microseconds=rnd.randint(0, 3)),
             f"d{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "city string, t timestamp, doc string")
    got = rank_newest_first(df, ["city"], "t", ["doc"]).select("city", "doc", "rank")
    w = Window.partitionBy("city").orderBy(F.col("t").desc(), F.col("doc").desc())
    want = df.select("city", "doc", F.row_number().over(w).alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_completed_hours_gate(spark):
    msgs = spark.createDataFrame([
        ("g1", 1, datetime(2025, 3, 1, 8, 5)), ("g2", 1, datetime(2025, 3, 1, 8, 9)),
        ("g1", 2, datetime(2025, 3, 1, 9, 1)), ("g2", 2, datetime(2025, 3, 1, 10, 0)),
        ("g9", 1, datetime(2025, 3, 1, 11, 0))], "group_name string, message_id long, sent_time timestamp")
    got = {r.hour.hour: (r.n, r.is_complete) for r in ingest.completed_hours(msgs, ["g1", "g2"]).collect()}
    assert got == {8: (2, True), 9: (1, False), 10: (1, False)}
    silent = {r.hour.hour: r.is_complete for r in ingest.completed_hours(msgs, ["g1", "g2", "g3"]).collect()}
    assert not any(silent.values())


def test_cyclical_features(spark):
    req = spark.createDataFrame([(1, "Monday", 0), (2, "Tuesday", 6), (3, "Sunday", 18)],
                                "request_id long, day_of_week string, hour int")
    got = {r.request_id: r for r in predict.cyclical_features(req).collect()}
    assert math.isclose(got[2].hour_sin, 1, abs_tol=1e-9) and math.isclose(got[2].day_sin, 0.781831, abs_tol=1e-6)
    assert math.isclose(got[3].hour_sin, -1, abs_tol=1e-9) and math.isclose(got[3].day_cos, 0.623490, abs_tol=1e-6)
    assert (got[1].day_num, got[1].hour_cos, got[1].day_cos) == (0, 1.0, 1.0)
