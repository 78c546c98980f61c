"""Ready-to-run queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that store or
publish write below the shared work folder and return what they wrote. Reporting periods default to the standard dashboard periods below
and can be overridden per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.lexicon import load_lexicon
from waypulse.operators import (
    analysis, audit, blockages, dedup, extract, feed, ingest, overview, predict, reliability, rollups, status, suggest, threads,
    timeline,
)
from waypulse.plans import jobs
from waypulse.session import new_run_dir
from waypulse.sources import records
from waypulse.sources.tables import read_table

# Dashboard periods: the analysed week, the current-status instant and the
# two overlapping feed fetches (UTC).
WEEK_START = "2025-03-03T00:00:00Z"
WEEK_END = "2025-03-10T00:00:00Z"
AS_OF = "2025-04-01T00:00:00Z"
FEED_START = "2025-03-25T00:00:00Z"
FEED_END = "2025-04-01T00:00:00Z"
PREVIOUS_FEED_START = "2025-03-24T00:00:00Z"
PREVIOUS_FEED_END = "2025-03-31T00:00:00Z"
TRAINING_CUTOFF = "2025-03-19T00:00:00Z"
RECENT_PER_GROUP = 20
TOP_K = 25


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- ingest ---------------------------------------------------------------

def normalize_messages(spark, tables_dir):
    """Fetched chat without textless rows, with the reply flag."""
    return ingest.normalize_messages(_t(spark, tables_dir, "chat_messages"))


def flag_admins(spark, tables_dir):
    """Every fetched chat row with its sender's admin flag for that group."""
    return ingest.flag_admins(_t(spark, tables_dir, "chat_messages"), _t(spark, tables_dir, "group_admins"))


def attach_reply_context(spark, tables_dir):
    """One row per message key; replies carry 'parent => reply' text."""
    copies = ingest.chosen_copies(_t(spark, tables_dir, "chat_messages"))
    return ingest.attach_reply_context(copies).select("group_name", "message_id", "text", "is_reply")


def _stored(spark, df, label):
    """Write a job's result below the shared work folder and read it back."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def messages(spark, tables_dir):
    """The message table built from fetched chat and the admin lists."""
    return ingest.ingest_chat_messages(_t(spark, tables_dir, "chat_messages"),
                                       _t(spark, tables_dir, "group_admins"))


def ingest_chat_messages(spark, tables_dir):
    """Build, store and publish the message table: one row per message key with its flags and reply context."""
    table, root = messages(spark, tables_dir), new_run_dir(spark, "ingest")
    jobs.write_messages(table, f"{root}/messages", records_path=f"{root}/topic")
    return spark.read.schema(table.schema).parquet(f"{root}/messages")


def recent_per_group(spark, tables_dir, n: int = RECENT_PER_GROUP):
    """The newest messages of each group."""
    return ingest.recent_per_group(_t(spark, tables_dir, "chat_messages"), n)


def new_messages(spark, tables_dir):
    """Messages above their group's highest archived id."""
    return ingest.new_messages(messages(spark, tables_dir), _t(spark, tables_dir, "archived_messages"))


def poll_new_messages(spark, tables_dir, n: int = RECENT_PER_GROUP):
    """One scheduled poll: newest ``n`` keys per group above the archive mark, enriched, archived and published."""
    chat = _t(spark, tables_dir, "chat_messages")
    recent = ingest.recent_per_group(chat, n).select("group_name", "message_id")
    marks = ingest.archive_marks(_t(spark, tables_dir, "archived_messages"))
    kept = (recent.join(marks, "group_name", "left")
            .where(F.col("message_id") > F.coalesce(F.col("_mark"), F.lit(0)))
            .drop("_mark"))
    kept, root = _stored(spark, kept, "poll-keys"), new_run_dir(spark, "poll")
    enriched = ingest.ingest_chat_messages(ingest.with_parents(chat, kept), _t(spark, tables_dir, "group_admins"))
    polled = enriched.join(kept, ["group_name", "message_id"], "left_semi")
    jobs.run_poll(polled, f"{root}/archive", f"{root}/topic", batch_id=0)
    return spark.read.schema(polled.schema).parquet(f"{root}/archive").select(*polled.columns)


def _texted(spark, tables_dir):
    """One copy of each message with text, without reply context."""
    copies = ingest.chosen_copies(_t(spark, tables_dir, "chat_messages"))
    return copies.where(ingest.has_text(F.col("text")))


def group_hour_counts(spark, tables_dir):
    """Messages per group and UTC hour."""
    return ingest.group_hour_counts(_texted(spark, tables_dir))


def completed_hours(spark, tables_dir):
    """Per UTC hour of counted-group messages: count and whether every counted group has moved past it."""
    lex = load_lexicon(spark, tables_dir)
    return ingest.completed_hours(_texted(spark, tables_dir), lex.groups)


def backfill_history(spark, tables_dir, as_of: str = AS_OF, days: int = 7):
    """Counted-group messages of the trailing days, keyed by hour, published in the order of the release gate."""
    lex, root = load_lexicon(spark, tables_dir), new_run_dir(spark, "backfill")
    batches = _stored(spark, jobs.backfill_batches(messages(spark, tables_dir), lex.groups, as_of, days), "backfill-messages")
    jobs.publish_backfill(batches, f"{root}/topic")
    return batches


# ---- extraction -----------------------------------------------------------

def _sentences(spark, tables_dir):
    return extract.split_sentences(messages(spark, tables_dir))


def split_sentences(spark, tables_dir):
    """Messages cut into numbered sentences (a reply stays whole)."""
    return _sentences(spark, tables_dir)


def drop_questions(spark, tables_dir):
    """Sentences without a question marker, replies always kept, positions unchanged."""
    lex = load_lexicon(spark, tables_dir)
    return extract.drop_questions(_sentences(spark, tables_dir), lex)


def match_checkpoint(spark, tables_dir):
    """Each kept sentence with the checkpoint of its leftmost, then longest, alias."""
    lex = load_lexicon(spark, tables_dir)
    return extract.match_checkpoint(extract.drop_questions(_sentences(spark, tables_dir), lex), lex)


def classify_status(spark, tables_dir):
    """Each kept sentence with its highest-priority status keyword."""
    lex = load_lexicon(spark, tables_dir)
    return extract.classify_status(extract.drop_questions(_sentences(spark, tables_dir), lex), lex)


def classify_direction(spark, tables_dir):
    """Each kept sentence with its highest-priority direction, 'both' by default."""
    lex = load_lexicon(spark, tables_dir)
    return extract.classify_direction(extract.drop_questions(_sentences(spark, tables_dir), lex), lex)


def lookup_city(spark, tables_dir):
    """Each declared checkpoint with one city."""
    return extract.lookup_city(_t(spark, tables_dir, "checkpoint_aliases"),
                               _t(spark, tables_dir, "city_checkpoints"))


def extract_reports(spark, tables_dir):
    """Structured reports extracted from the message table."""
    lex = load_lexicon(spark, tables_dir)
    return _stored(spark, extract.extract_reports(messages(spark, tables_dir), lex), "reports")


def suggest_aliases(spark, tables_dir):
    """Phrases of status sentences without a known checkpoint, with the nearest alias."""
    lex = load_lexicon(spark, tables_dir)
    return suggest.suggest_aliases(extract.drop_questions(_sentences(spark, tables_dir), lex), lex)


# ---- bus records ----------------------------------------------------------

def decode_messages(spark, tables_dir):
    """Inbound message records decoded into typed message fields."""
    return records.decode_messages(_t(spark, tables_dir, "raw_records"))


def drop_incomplete(spark, tables_dir):
    """Decoded inbound messages with all six fields present."""
    return records.drop_incomplete(records.decode_messages(_t(spark, tables_dir, "raw_records")))


def decode_reports(spark, tables_dir):
    """Report-topic records decoded into typed report fields."""
    return records.decode_reports(_t(spark, tables_dir, "raw_records"))


def audit_topics(spark, tables_dir):
    """Daily audit of both topics; unusable records are written to a quarantine table by date."""
    facts = _stored(spark, audit.record_facts(_t(spark, tables_dir, "raw_records")), "record-facts")
    audit.unusable_records(facts).write.partitionBy("record_date").parquet(new_run_dir(spark, "quarantine"))
    return audit.audit_topics(facts)


def bloom_dedup_messages(spark, tables_dir, false_positive_rate: float = 0.01):
    """Complete inbound messages passed through a bounded-memory first-seen filter."""
    raw = records.topic_records(_t(spark, tables_dir, "raw_records"), records.MESSAGE_TOPIC)
    decoded = records.drop_incomplete(records.decode_message_frame(raw, keep=["record_time"]))
    return dedup.bloom_first_seen(decoded, dedup.estimated_keys(decoded), false_positive_rate)


def publish_messages(spark, tables_dir):
    """Publish the messages as JSON records keyed by their group."""
    return _stored(spark, records.encode_messages(messages(spark, tables_dir)), "message-records")


def publish_reports(spark, tables_dir):
    """Publish the stored reports as unkeyed JSON records."""
    return _stored(spark, records.encode_reports(_t(spark, tables_dir, "reports")), "report-records")


# ---- rollups --------------------------------------------------------------

def checkpoint_window_counts(spark, tables_dir):
    """Per hourly window and checkpoint: city, totals and the six side/state counters."""
    return rollups.checkpoint_window_counts(_t(spark, tables_dir, "reports"))


def window_last_state(spark, tables_dir):
    """Per hourly window and checkpoint: the newest enter-side and exit-side state."""
    return rollups.window_last_state(_t(spark, tables_dir, "reports"))


def window_keys(spark, tables_dir):
    """Per hourly window and checkpoint: the window id and unit."""
    reports = _t(spark, tables_dir, "reports")
    starts = reports.select(rollups.floor_to_minutes(F.col("sent_time"), 60).alias("start_time"),
                            "checkpoint").distinct()
    return rollups.window_keys(starts)


def rebuild_checkpoint_windows(spark, tables_dir):
    """Recompute the hourly checkpoint window table from all stored reports and store it by date."""
    target = f"{new_run_dir(spark, 'rebuild')}/windows"
    jobs.rebuild_checkpoint_windows(_t(spark, tables_dir, "reports"), target)
    return spark.read.parquet(target).select(*rollups.WINDOW_TABLE_COLUMNS)


def window_counts(spark, tables_dir):
    """Per hourly window: totals and a zero-filled count per declared lexicon member."""
    lex = load_lexicon(spark, tables_dir)
    return rollups.window_counts(_t(spark, tables_dir, "reports"), lex)


def upsert_windows(spark, tables_dir):
    """The window table reduced to one current row per window id."""
    emitted, root = _t(spark, tables_dir, "checkpoint_windows"), new_run_dir(spark, "upsert")
    jobs.upsert_window_batch(emitted, f"{root}/windows", root)
    return spark.read.parquet(f"{root}/windows").select(*analysis.current_windows(emitted).columns)


# ---- analysis -------------------------------------------------------------

def scan_windows(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Current window versions starting in the range."""
    return analysis.scan_windows(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def checkpoint_totals(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: summed counters, side totals and admin count for the range."""
    return analysis.checkpoint_totals(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def compare_periods(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: counters for the range and for the range before."""
    return analysis.compare_periods(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def state_percentages(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: each state's share of its side."""
    return analysis.state_percentages(checkpoint_totals(spark, tables_dir, start, end))


def state_trends(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: percentage change of each counter against the range before."""
    return analysis.state_trends(compare_periods(spark, tables_dir, start, end))


def admin_split(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: admin against non-admin reports."""
    return analysis.admin_split(checkpoint_totals(spark, tables_dir, start, end))


def state_time_series(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city, checkpoint and window start: the last states, Unknown when missing."""
    return analysis.state_time_series(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def nest_time_series(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and checkpoint: side totals with the ordered state series."""
    return analysis.nest_time_series(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def state_scores(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """State series points scored for charting (open 1, traffic 0.5, else 0)."""
    return analysis.state_scores(state_time_series(spark, tables_dir, start, end))


def checkpoint_analysis(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Weekly analysis per city and checkpoint against the week before."""
    return analysis.checkpoint_analysis(_t(spark, tables_dir, "checkpoint_windows"), start, end)


def trend_verdicts(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per checkpoint, state and side: rounded share and trend with a verdict."""
    return analysis.trend_verdicts(checkpoint_analysis(spark, tables_dir, start, end))


def rank_by_coverage(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Analysed checkpoints of each city ranked by series length."""
    return analysis.rank_by_coverage(checkpoint_analysis(spark, tables_dir, start, end))


def analysis_board(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Weekly analysis page: per checkpoint, state and side, with coverage rank."""
    return analysis.analysis_board(checkpoint_analysis(spark, tables_dir, start, end))


# ---- status ---------------------------------------------------------------

def lookback_reports(spark, tables_dir, as_of=AS_OF):
    """Stored reports of the trailing lookback before as_of."""
    return status.lookback(_t(spark, tables_dir, "reports"), as_of)


def current_status(spark, tables_dir, as_of=AS_OF):
    """Per city and checkpoint: newest enter-side and exit-side report within the lookback."""
    return status.current_status(_t(spark, tables_dir, "reports"), as_of)


def latest_report(spark, tables_dir, as_of=AS_OF):
    """Per city and checkpoint: newest report and the newest-first history within the lookback."""
    return status.latest_report(_t(spark, tables_dir, "reports"), as_of)


def latest_by_direction(spark, tables_dir):
    """Per checkpoint over all reports: newest enter-side and exit-side status and time."""
    return status.latest_by_direction(_t(spark, tables_dir, "reports"))


def rank_by_recency(spark, tables_dir, as_of=AS_OF):
    """Current-status rows of each city ranked by enter, then exit update time."""
    return status.rank_by_recency(current_status(spark, tables_dir, as_of)).select(
        "city", "checkpoint", "enter_time", "exit_time", "rank")


def report_age(spark, tables_dir, as_of=AS_OF):
    """Floored age of each side's latest update at as_of."""
    return status.report_age(current_status(spark, tables_dir, as_of), as_of)


def status_board(spark, tables_dir, as_of=AS_OF):
    """The current-status page: latest side states, ranks and ages."""
    return status.status_board(_t(spark, tables_dir, "reports"), as_of)


def answer_questions(spark, tables_dir):
    """Chat questions about a checkpoint with the status last reported on either side."""
    questions = timeline.find_questions(_sentences(spark, tables_dir), load_lexicon(spark, tables_dir))
    return timeline.answer_questions(questions, _t(spark, tables_dir, "reports"))


def checkpoint_status_history(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per checkpoint and side: the spells of open, traffic and closed, and how long each lasted."""
    return timeline.status_history(_t(spark, tables_dir, "reports"), start, end)


def city_closures(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Per city and side: how many of its checkpoints were closed at once, from moment to moment."""
    return blockages.city_closures(_t(spark, tables_dir, "reports"), _t(spark, tables_dir, "city_checkpoints"), start, end)


def estimate_reopening(spark, tables_dir, as_of=AS_OF):
    """Checkpoint sides blocked at as_of, with how much longer such blockages usually lasted there."""
    return blockages.estimate_reopening(_t(spark, tables_dir, "reports"), as_of)


def rate_sources(spark, tables_dir):
    """Per group, for admins and members: how often the next report from another group confirms theirs."""
    return reliability.rate_sources(_t(spark, tables_dir, "reports"))


def resolve_reply_threads(spark, tables_dir):
    """Status replies with the checkpoint that their thread is about, however far up it is named."""
    found = threads.thread_messages(_t(spark, tables_dir, "chat_messages"), load_lexicon(spark, tables_dir))
    return threads.resolve_reply_threads(_stored(spark, found, "thread-messages"), lambda df, label: _stored(spark, df, label))


# ---- overview -------------------------------------------------------------

def report_totals(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """One row of report totals for the range: all, admin, non-admin."""
    return overview.report_totals(_t(spark, tables_dir, "reports"), start, end)


def dimension_totals(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Report counts by declared city, checkpoint, status, direction and group."""
    lex = load_lexicon(spark, tables_dir)
    return overview.dimension_totals(_t(spark, tables_dir, "reports"), lex, start, end)


def hourly_volume(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """Report volume per non-empty UTC hour of the range."""
    return overview.hourly_volume(_t(spark, tables_dir, "reports"), start, end)


def overview_widgets(spark, tables_dir, start=WEEK_START, end=WEEK_END):
    """All overview widgets in long form: totals, dimension counts and hourly volume."""
    lex = load_lexicon(spark, tables_dir)
    return overview.overview(_t(spark, tables_dir, "reports"), lex, start, end)


def top_checkpoints(spark, tables_dir, start=WEEK_START, end=WEEK_END, search: str = "", k: int = TOP_K):
    """The checkpoints with the most reports, optionally filtered by name."""
    return overview.top_checkpoints(dimension_totals(spark, tables_dir, start, end), search, k)


# ---- feed -----------------------------------------------------------------

def scan_messages(spark, tables_dir, start=FEED_START, end=FEED_END):
    """Archived documents of the range, parsed and ranked newest first."""
    return feed.ranked_scan_messages(_t(spark, tables_dir, "archived_messages"), start, end)


def tag_city_messages(spark, tables_dir):
    """Archived documents tagged, per city, with the first listed checkpoint they name."""
    lex = load_lexicon(spark, tables_dir)
    return feed.tag_city_messages(_t(spark, tables_dir, "archived_messages"), lex)


def live_feed(spark, tables_dir, start=FEED_START, end=FEED_END):
    """Tagged non-question (or reply) documents of the range, ranked per city."""
    lex = load_lexicon(spark, tables_dir)
    return feed.live_feed(_t(spark, tables_dir, "archived_messages"), lex, start, end)


def merge_feed(spark, tables_dir):
    """Two overlapping feed fetches merged, one row per message, the fresh one winning."""
    archive = _t(spark, tables_dir, "archived_messages")
    fresh = feed.scan_messages(archive, FEED_START, FEED_END)
    previous = feed.scan_messages(archive, PREVIOUS_FEED_START, PREVIOUS_FEED_END)
    return feed.merge_feed(fresh, previous)


def feed_board(spark, tables_dir, start=FEED_START, end=FEED_END):
    """The live feed page: one row per city and message with its age."""
    return feed.feed_board(live_feed(spark, tables_dir, start, end), end)


# ---- prediction -----------------------------------------------------------

def validate_requests(spark, tables_dir):
    """Each prediction request with its first missing or invalid field."""
    return predict.validate_requests(_t(spark, tables_dir, "prediction_requests")).select("request_id", "error")


def cyclical_features(spark, tables_dir):
    """Sine and cosine of weekday and hour for valid requests."""
    checked = predict.validate_requests(_t(spark, tables_dir, "prediction_requests"))
    return predict.cyclical_features(checked.where(F.col("error").isNull()))


def encode_checkpoint(spark, tables_dir):
    """The model feature vector of each valid request."""
    checked = predict.validate_requests(_t(spark, tables_dir, "prediction_requests"))
    valid = checked.where(F.col("error").isNull())
    vocab = predict.checkpoint_vocabulary(_t(spark, tables_dir, "reports"))
    return predict.encode_checkpoint(predict.cyclical_features(valid), valid, vocab)


def train_status_model(spark, tables_dir):
    """Fit the model; returns its in-sample fit per label over the weighted history."""
    reports = _t(spark, tables_dir, "reports")
    model, vocab = predict.train_status_model(reports)
    return predict.training_fit(model, predict.training_rows(reports, vocab))


def predict_status(spark, tables_dir):
    """Prediction requests validated and scored with a model fitted on the stored reports."""
    reports = _t(spark, tables_dir, "reports")
    model, vocab = predict.train_status_model(reports)
    return predict.predict_status(_t(spark, tables_dir, "prediction_requests"), model, vocab)


def evaluate_status_model(spark, tables_dir, cutoff=TRAINING_CUTOFF):
    """Accuracy per checkpoint of a model fitted before the cutoff, on the reports after it."""
    return predict.evaluate_status_model(_t(spark, tables_dir, "reports"), cutoff)


__all__ = [name for name in dir() if not name.startswith("_")]
