"""Congestion prediction: Open vs Traffic by checkpoint, weekday and hour.

Features are four cyclical time features followed by a one-hot code of the
checkpoint. Training pre-aggregates the report history to one weighted row
per (checkpoint, weekday, hour, label), so the fit works on a table bounded
by the lexicon and the calendar however long the history grows. The model is
a soft-voting ensemble (equal weights) of smoothed cell rates and MLlib
boosted trees.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import as_utc_wallclock, instant

# English day names accepted by requests, Monday first (day_num 0..6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CHECKPOINT_PREFIX = "checkpoint_"
# Status codes used as labels: 0 = Open, 1 = Traffic; 'closed' is not a label.
LABEL_OF_STATUS = {"open": 0.0, "manned": 0.0, "traffic": 1.0}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Name the first missing or invalid field of each request (null when valid)."""
    err = (F.when(F.col("checkpoint").isNull(), F.lit("Missing field: checkpoint"))
           .when(F.col("day_of_week").isNull(), F.lit("Missing field: day_of_week"))
           .when(F.col("hour").isNull(), F.lit("Missing field: hour"))
           .when(~F.col("day_of_week").isin(*DAY_NAMES), F.lit("Invalid field: day_of_week"))
           .when(~F.col("hour").between(0, 23), F.lit("Invalid field: hour")))
    return requests.withColumn("error", err)


def day_number(day: Column) -> Column:
    expr = None
    for i, name in enumerate(DAY_NAMES):
        expr = F.when(day == name, F.lit(i)) if expr is None else expr.when(day == name, F.lit(i))
    return expr.cast("int")


def _cyc(x: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclical_columns(day_num: Column, hour: Column) -> list[Column]:
    hs, hc = _cyc(hour, 24)
    ds, dc = _cyc(day_num, 7)
    return [hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("day_sin"), dc.alias("day_cos")]


def cyclical_features(valid: DataFrame) -> DataFrame:
    """Sine/cosine of weekday (Monday = 0) and hour for valid requests."""
    with_day = valid.withColumn("day_num", day_number(F.col("day_of_week")))
    return with_day.select("request_id", "day_num", *cyclical_columns(F.col("day_num"), F.col("hour")))


def checkpoint_vocabulary(reports: DataFrame) -> DataFrame:
    """Distinct labelled checkpoints in code-point order with their 0-based index.

    The set is bounded by the lexicon, so the single ordered window runs
    over a few dozen rows.
    """
    names = reports.where(F.col("status").isin(*LABEL_OF_STATUS)).select("checkpoint").distinct()
    return names.select("checkpoint",
                        (F.row_number().over(Window.orderBy("checkpoint")) - 1).cast("int").alias("idx"))


def bare_name(checkpoint: Column) -> Column:
    """Drop one leading 'checkpoint_' prefix; no trimming."""
    return F.when(checkpoint.startswith(CHECKPOINT_PREFIX),
                  checkpoint.substr(F.lit(len(CHECKPOINT_PREFIX) + 1), F.length(checkpoint))
                  ).otherwise(checkpoint)


def with_slots(df: DataFrame, size: Column) -> DataFrame:
    """Add ``_slots`` = [0 .. size-1], the one-hot positions.

    Kept in its own projection: the size may be a scalar subquery, which
    Spark does not allow inside the higher-order function that uses it.
    """
    return df.withColumn("_slots", F.when(size > 0, F.sequence(F.lit(0), size - 1))
                         .otherwise(F.array().cast("array<int>")))


def feature_array(index: Column) -> Column:
    """[hour_sin, hour_cos, day_sin, day_cos] followed by the one-hot code over ``_slots``."""
    base = F.array(F.col("hour_sin"), F.col("hour_cos"), F.col("day_sin"), F.col("day_cos"))
    code = F.transform(F.col("_slots"), lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.concat(base, code)


def encode_checkpoint(features: DataFrame, requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Attach the checkpoint index and the full feature array to cyclical features."""
    names = requests.select("request_id", bare_name(F.col("checkpoint")).alias("name"))
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    joined = with_slots(features.join(names, "request_id")
                        .join(vocabulary.withColumnRenamed("checkpoint", "name"), "name", "left"), size)
    return joined.select("request_id", F.col("idx").alias("checkpoint_index"),
                         feature_array(F.col("idx")).alias("features"))


def training_rows(reports: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Weighted training rows: one per (checkpoint, weekday, hour, label).

    Each distinct report counts once; the UTC weekday and hour of its send
    time are the features.
    """
    labelled = (reports.select("report_id", "checkpoint", "sent_time", "status").distinct()
                .where(F.col("status").isin(*LABEL_OF_STATUS))
                .select("checkpoint",
                        F.weekday(as_utc_wallclock(F.col("sent_time"))).alias("day_num"),
                        F.hour(as_utc_wallclock(F.col("sent_time"))).alias("hour"),
                        F.when(F.col("status") == "traffic", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label")))
    grouped = labelled.groupBy("checkpoint", "day_num", "hour", "label").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    with_idx = grouped.join(vocabulary, "checkpoint")
    cyc = with_slots(with_idx.select(
        *cyclical_columns(F.col("day_num"), F.col("hour")), "idx", "label", "weight"), size)
    return cyc.select(array_to_vector(feature_array(F.col("idx"))).alias("features"), "label", "weight")


SMOOTHING = 5.0


def decode_cells(df: DataFrame, features: str = "features") -> DataFrame:
    """Recover (checkpoint index, weekday, hour) from a feature vector column.

    The cyclical pairs are inverted with ``atan2``; the one-hot part gives the
    index (null for an unseen name). Adds ``_i``, ``_d``, ``_h``.
    """
    arr = vector_to_array(F.col(features))
    hour = F.pmod(F.round(F.atan2(arr[0], arr[1]) * 24 / (2 * math.pi)), F.lit(24.0)).cast("int")
    day = F.pmod(F.round(F.atan2(arr[2], arr[3]) * 7 / (2 * math.pi)), F.lit(7.0)).cast("int")
    pos = F.array_position(F.slice(arr, 5, 1 << 30), F.lit(1.0)).cast("int")
    return df.withColumn("_h", hour).withColumn("_d", day) \
        .withColumn("_i", F.when(pos > 0, pos - 1).cast("int"))


def with_time_parts(df: DataFrame, features: str = "features") -> DataFrame:
    """Append the recovered hour and weekday to the vector, so trees can split on them."""
    arr = vector_to_array(F.col(features))
    hour = F.pmod(F.round(F.atan2(arr[0], arr[1]) * 24 / (2 * math.pi)), F.lit(24.0))
    day = F.pmod(F.round(F.atan2(arr[2], arr[3]) * 7 / (2 * math.pi)), F.lit(7.0))
    return df.withColumn(features, array_to_vector(F.concat(arr, F.array(hour, day))))


class CellRateModel:
    """Traffic rate per (checkpoint, weekday, hour) cell, smoothed toward coarser pools.

    A cell's rate is pulled toward the rate of the same checkpoint and hour on
    the same kind of day (weekday or weekend), which is pulled toward the
    checkpoint's overall rate, which is pulled toward the global rate; each
    step adds ``SMOOTHING`` pseudo-reports. All tables are keyed by lexicon
    and calendar cells, so they stay small however long the history is.
    """

    def __init__(self, global_rate: float, checkpoint_rates: DataFrame, pooled_rates: DataFrame,
                 cells: DataFrame):
        self.global_rate = global_rate
        self.checkpoint_rates = checkpoint_rates
        self.pooled_rates = pooled_rates
        self.cells = cells

    @classmethod
    def fit(cls, training: DataFrame) -> "CellRateModel":
        rows = decode_cells(training).withColumn("_wk", F.col("_d") < 5) \
            .withColumn("_t", F.col("label") * F.col("weight"))
        totals = rows.agg(F.sum("_t").alias("t"), F.sum("weight").alias("n")).first()
        g = float(totals["t"] / totals["n"]) if totals["n"] else 0.0
        m = F.lit(SMOOTHING)
        cp = rows.groupBy("_i").agg(F.sum("_t").alias("t"), F.sum("weight").alias("n")) \
            .select("_i", ((F.col("t") + m * g) / (F.col("n") + m)).alias("pc"))
        pooled = rows.groupBy("_i", "_wk", "_h").agg(F.sum("_t").alias("t"), F.sum("weight").alias("n")) \
            .join(cp, "_i").select("_i", "_wk", "_h", ((F.col("t") + m * F.col("pc")) / (F.col("n") + m)).alias("pw"))
        cells = rows.groupBy("_i", "_d", "_h").agg(F.sum("_t").alias("tc"), F.sum("weight").alias("nc"))
        return cls(g, cp.cache(), pooled.cache(), cells.cache())

    def p_traffic(self, df: DataFrame) -> DataFrame:
        """Add ``_p_cells`` to rows holding a ``features`` vector."""
        cells = decode_cells(df).withColumn("_wk", F.col("_d") < 5)
        joined = (cells.join(self.checkpoint_rates, "_i", "left")
                  .join(self.pooled_rates, ["_i", "_wk", "_h"], "left")
                  .join(self.cells, ["_i", "_d", "_h"], "left"))
        prior = F.coalesce(F.col("pw"), F.col("pc"), F.lit(self.global_rate))
        p = (F.coalesce(F.col("tc"), F.lit(0.0)) + F.lit(SMOOTHING) * prior) / \
            (F.coalesce(F.col("nc"), F.lit(0.0)) + F.lit(SMOOTHING))
        return joined.withColumn("_p_cells", p).drop("_i", "_d", "_h", "_wk", "pc", "pw", "tc", "nc")

    def save(self, path: str) -> None:
        self.checkpoint_rates.write.mode("overwrite").parquet(f"{path}/checkpoint_rates")
        self.pooled_rates.write.mode("overwrite").parquet(f"{path}/pooled_rates")
        self.cells.write.mode("overwrite").parquet(f"{path}/cells")
        _write_text(path, "global_rate", repr(self.global_rate))

    @classmethod
    def load(cls, path: str) -> "CellRateModel":
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        return cls(float(_read_text(path, "global_rate")),
                   spark.read.parquet(f"{path}/checkpoint_rates"),
                   spark.read.parquet(f"{path}/pooled_rates"), spark.read.parquet(f"{path}/cells"))


class StatusModel:
    """Soft vote (equal weights) of the smoothed cell rates and boosted trees.

    Both members read the same feature vector; the trees get the recovered
    hour and weekday appended so that a weekday-morning window is a couple
    of splits rather than a region of sine/cosine space.
    """

    def __init__(self, cells: CellRateModel, boosted: GBTClassificationModel, vocabulary_size: int):
        self.cells = cells
        self.boosted = boosted
        self.vocabulary_size = vocabulary_size

    @classmethod
    def fit(cls, training: DataFrame, vocabulary_size: int, seed: int = 7) -> "StatusModel":
        cells = CellRateModel.fit(training)
        boosted = GBTClassifier(maxIter=40, maxDepth=5, seed=seed, weightCol="weight") \
            .fit(with_time_parts(training))
        return cls(cells, boosted, vocabulary_size)

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add p_open and p_traffic (mean of member probabilities) to ``features`` rows."""
        out = self.cells.p_traffic(vectors)
        trees = self.boosted.setProbabilityCol("_p_trees").setPredictionCol("_pred_trees") \
            .setRawPredictionCol("_raw_trees").transform(with_time_parts(out))
        trees = trees.withColumn("_p_trees", vector_to_array(F.col("_p_trees"))[1]) \
            .drop("_pred_trees", "_raw_trees")
        p_traffic = (F.col("_p_cells") + F.col("_p_trees")) / F.lit(2.0)
        return (trees.withColumn("p_traffic", p_traffic)
                .withColumn("p_open", F.lit(1.0) - F.col("p_traffic"))
                .drop("_p_cells", "_p_trees"))

    def save(self, path: str) -> None:
        self.cells.save(f"{path}/cells")
        self.boosted.write().overwrite().save(f"{path}/boosted")
        _write_text(path, "meta.json", json.dumps({"vocabulary_size": self.vocabulary_size}))

    @classmethod
    def load(cls, path: str) -> "StatusModel":
        meta = json.loads(_read_text(path, "meta.json"))
        return cls(CellRateModel.load(f"{path}/cells"), GBTClassificationModel.load(f"{path}/boosted"),
                   meta["vocabulary_size"])


def _write_text(path: str, name: str, text: str) -> None:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{name}")


def _read_text(path: str, name: str) -> str:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.read.text(f"{path}/{name}").first()["value"]


def train_status_model(reports: DataFrame, seed: int = 7) -> tuple[StatusModel, DataFrame]:
    """Fit the model on stored reports; returns the model and its vocabulary."""
    vocabulary = checkpoint_vocabulary(reports).cache()
    training = training_rows(reports, vocabulary).cache()
    size = vocabulary.count()
    model = StatusModel.fit(training, size, seed=seed)
    training.unpersist()
    return model, vocabulary


def training_fit(model: StatusModel, training: DataFrame) -> DataFrame:
    """Per label: training rows, reports (weight) and the weighted share predicted right."""
    scored = model.predict(training)
    right = F.when((F.col("p_traffic") > 0.5) == (F.col("label") == 1.0), F.col("weight")).otherwise(0.0)
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("reports"),
        (F.sum(right) / F.sum("weight")).alias("accuracy"))


def predict_status(requests: DataFrame, model: StatusModel, vocabulary: DataFrame) -> DataFrame:
    """Validate and score each request; invalid requests carry only their error."""
    checked = validate_requests(requests)
    valid = checked.where(F.col("error").isNull())
    feats = encode_checkpoint(cyclical_features(valid), valid, vocabulary)
    scored = model.predict(feats.select("request_id", array_to_vector("features").alias("features")))
    scored = scored.select("request_id", "p_open", "p_traffic",
                           F.when(F.col("p_traffic") > 0.5, F.lit("Traffic")).otherwise(F.lit("Open"))
                           .alias("predicted_status"))
    return (checked.select("request_id", "error").join(scored, "request_id", "left")
            .select("request_id", "error", "predicted_status", "p_open", "p_traffic"))


def evaluate_status_model(reports: DataFrame, cutoff) -> DataFrame:
    """Fit on the reports before ``cutoff`` and score the predictions of the later ones per checkpoint.

    Later reports are first counted by checkpoint, weekday and hour, as all
    reports of such a cell get the same prediction. Their own statuses are only
    compared with it. Checkpoints unknown before the cutoff are scored too.
    """
    labelled = (reports.select("report_id", "checkpoint", "sent_time", "status").distinct()
                .where(F.col("status").isin(*LABEL_OF_STATUS)))
    earlier, later = (labelled.where(c) for c in (F.col("sent_time") < instant(cutoff), F.col("sent_time") >= instant(cutoff)))
    model, vocabulary = train_status_model(earlier)
    wallclock = as_utc_wallclock(F.col("sent_time"))
    cells = (later.groupBy("checkpoint", F.weekday(wallclock).alias("day_num"), F.hour(wallclock).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "traffic").alias("traffic")))
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    encoded = with_slots(cells.join(vocabulary, "checkpoint", "left")
                         .select("checkpoint", "n", "traffic", "idx", *cyclical_columns(F.col("day_num"), F.col("hour"))), size)
    scored = model.predict(encoded.select("checkpoint", "n", "traffic", array_to_vector(feature_array(F.col("idx"))).alias("features")))
    says_traffic = F.col("p_traffic") > 0.5
    tested = scored.groupBy("checkpoint").agg(
        F.sum("n").alias("n_test"), F.sum("traffic").alias("actual_traffic"),
        F.sum(F.when(says_traffic, F.col("n")).otherwise(0)).alias("predicted_traffic"),
        F.sum(F.when(says_traffic, F.col("traffic")).otherwise(F.col("n") - F.col("traffic"))).alias("correct"))
    trained = earlier.groupBy("checkpoint").agg(F.count(F.lit(1)).alias("n_train"))
    return tested.join(trained, "checkpoint", "left").select(
        "checkpoint", F.coalesce("n_train", F.lit(0)).alias("n_train"), "n_test", "actual_traffic", "predicted_traffic",
        "correct", (F.col("correct") / F.col("n_test")).alias("accuracy"))
