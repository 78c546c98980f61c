"""The congestion model learns a planted pattern, scores coherently and survives save/load."""

from __future__ import annotations

import os
from datetime import datetime, timedelta


from waypulse.operators import predict

REPORT_SCHEMA = ("report_id string, group_name string, message_id long, pos int, sent_time timestamp, "
                 "is_admin boolean, checkpoint string, city string, status string, direction string")


def _history(spark):
    rows = []
    day = datetime(2025, 3, 3)  # a Monday
    i = 0
    for d in range(28):
        for h in range(24):
            for cp in ("P", "Q"):
                busy = cp == "P" and (day + timedelta(days=d)).weekday() < 5 and 7 <= h <= 9
                for k in range(3):
                    st = "traffic" if busy else ("open" if k else "manned")
                    rows.append((f"g-{i}-0", "g", i, 0, day + timedelta(days=d, hours=h, minutes=k),
                                 False, cp, "C", st, "both"))
                    i += 1
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_pattern_probabilities_and_persistence(spark, scratch):
    reports = _history(spark)
    model, vocab = predict.train_status_model(reports)
    reqs = spark.createDataFrame(
        [(1, "P", "Tuesday", 8), (2, "checkpoint_P", "Tuesday", 8), (3, "P", "Tuesday", 14),
         (4, "P", "Sunday", 8), (5, "Q", "Tuesday", 8), (6, None, "Monday", 1), (7, "P", "monday", 3),
         (8, "P", "Monday", 24), (9, "unknown", "Friday", 8)],
        "request_id long, checkpoint string, day_of_week string, hour int")
    out = {r.request_id: r for r in predict.predict_status(reqs, model, vocab).collect()}
    assert out[1].predicted_status == "Traffic" and out[3].predicted_status == "Open"
    assert out[4].predicted_status == "Open" and out[5].predicted_status == "Open"
    assert out[1].p_traffic == out[2].p_traffic
    assert out[6].error == "Missing field: checkpoint" and out[6].p_open is None
    assert out[7].error == "Invalid field: day_of_week" and out[8].error == "Invalid field: hour"
    for r in out.values():
        if r.error is None:
            assert abs(r.p_open + r.p_traffic - 1) < 1e-9 and 0 <= r.p_traffic <= 1
    path = os.path.join(scratch, "model")
    model.save(path)
    again = predict.StatusModel.load(path)
    out2 = {r.request_id: r.p_traffic for r in predict.predict_status(reqs, again, vocab).collect()}
    assert out2 == {k: v.p_traffic for k, v in out.items()}
