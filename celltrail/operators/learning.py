"""A travel-mode model learned from labelled saved points.

Features are built with windows from each point and the subscriber's
earlier points only (never a label): motion, time of day, nearby stops,
the step kind against the previous point, how long the current still run
has lasted so far and the fastest recent move.  A random forest from Spark
ML learns the mode labels of training subscribers and predicts the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.clock import in_service_hours, time_of_day
from celltrail.operators.modes import near_subway, near_transit

FEATURES = [
    "speed",
    "log_distance",
    "log_dt",
    "tod",
    "near_m",
    "sub",
    "ctx",
    "first",
    "moved",
    "drift",
    "still",
    "still_so_far",
    "prev_speed",
    "max_speed_so_far",
    "car_like_so_far",
    "prev_moved",
]


def point_features(points: DataFrame, key: str = "imsi") -> DataFrame:
    """Add the feature columns; every window looks only at earlier points.

    Points that have them already are returned as they are, so a stored table
    of features can serve both training and prediction.
    """
    if all(c in points.columns for c in FEATURES):
        return points
    w = Window.partitionBy(key).orderBy("ts")
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = F.transform("nearest", lambda e: e["name"])
    prev_names = F.lag(names).over(w)
    df = points.select(
        "*",
        prev_names.isNull().cast("double").alias("first"),
        (prev_names.isNotNull() & (names != prev_names)).cast("double").alias("moved"),
        (prev_names.isNotNull() & (names == prev_names) & (F.col("distance_m") != 0)).cast("double").alias("drift"),
        (prev_names.isNotNull() & (names == prev_names) & (F.col("distance_m") == 0)).cast("double").alias("still"),
    )
    ctx = in_service_hours("ts") & near_transit(F.col("nearest"))
    run = F.sum(1 - F.col("still")).over(past)
    df = df.withColumn("_run", run)
    still_w = Window.partitionBy(key, "_run").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        F.log1p("distance_m").alias("log_distance"),
        F.log1p("dt_s").alias("log_dt"),
        time_of_day("ts").cast("double").alias("tod"),
        F.coalesce(F.get("nearest", 0)["distance_m"], F.lit(100000)).cast("double").alias("near_m"),
        near_subway(F.col("nearest")).cast("double").alias("sub"),
        ctx.cast("double").alias("ctx"),
        (F.sum(F.col("dt_s") * F.col("still")).over(still_w)).cast("double").alias("still_so_far"),
        F.coalesce(F.lag("speed").over(w), F.lit(0.0)).alias("prev_speed"),
        F.max("speed").over(past).alias("max_speed_so_far"),
        F.max(((~ctx) & (F.col("speed") > 1) & (F.col("distance_m") != 0)).cast("double")).over(past).alias(
            "car_like_so_far"
        ),
        F.coalesce(F.lag((names != prev_names).cast("double")).over(w), F.lit(0.0)).alias("prev_moved"),
    ).drop("_run")


def held_out(df: DataFrame, key: str = "imsi") -> F.Column:
    """Subscribers whose id ends in 0 or 1 are held out of training."""
    return F.substring(F.col(key), -1, 1).isin("0", "1")


def train_mode_model(points: DataFrame, trees: int = 40, depth: int = 12, seed: int = 7) -> PipelineModel:
    """Fit the random forest on training subscribers' labelled points."""
    train = point_features(points).where(~held_out(points))
    labels = StringIndexer(inputCol="mode", outputCol="label", handleInvalid="keep").fit(train)
    pipe = Pipeline(
        stages=[
            labels,
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label"),
            IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=labels.labels),
        ]
    )
    return pipe.fit(train)


def predict_held_out(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Predictions for held-out subscribers' points: imsi, ts, mode, predicted_mode."""
    test = point_features(points).where(held_out(points))
    return model.transform(test).select("imsi", "ts", "mode", "predicted_mode")


def accuracy(predictions: DataFrame) -> float:
    """Share of predictions equal to the label."""
    row = predictions.agg(F.avg((F.col("mode") == F.col("predicted_mode")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
