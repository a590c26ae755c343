"""Learned jobs: fill probability of open orders and market price forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.operators.replay import small
from bookflow.operators.snapshots import with_neighbours
from bookflow.operators.stats import MARKET
from bookflow.plans import archive
from bookflow.session import cut_lineage

TRAIN_SHARE = 0.75
FEATURES = ["log_age", "log_sightings"]
#: Keeps the weights small where there are few examples.
REGULARISATION = 0.003

#: A last price this many times the market's median comes from an absurd order.
SPIKE = 10.0
#: Price steps up to this share come from orders that fill bit by bit, so they go on.
SMALL_STEP = 0.002
DRIFT = 0.2


def fill_examples(rows: DataFrame, neighbours: DataFrame, polled: DataFrame) -> DataFrame:
    """Orders of snapshots that have a successor: cycle_id, order_id, train, label and features.

    ``label`` is 1 where the next snapshot, which polled the order's region too, lacks the order.
    ``neighbours`` says which snapshots train. The features are how long ago the order was issued
    and how many good snapshots have shown it so far; a missing or unreadable date counts as now.
    """
    so_far = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    issued = F.try_to_timestamp(F.trim("issued_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    hours = (F.col("frame_ts") - F.unix_seconds(issued)) / 3600.0
    next_regions = polled.select(F.col("cycle_id").alias("next_cycle_id"), "region_id")
    return (
        with_neighbours(rows, neighbours)
        .withColumn("log_sightings", F.log(F.count("*").over(so_far)))
        .join(next_regions, ["next_cycle_id", "region_id"], "left_semi")
        .select(
            "cycle_id",
            "order_id",
            "train",
            (~F.col("stays")).cast("double").alias("label"),
            F.log1p(F.greatest(F.coalesce(hours, F.lit(0.0)), F.lit(0.0))).alias("log_age"),
            "log_sightings",
        )
    )


def with_training_share(neighbours: DataFrame, cycles: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``train``: whether a snapshot is among the first ``share`` of its scanner's that have a successor."""
    scanner = Window.partitionBy("scanner_id")
    place = F.row_number().over(scanner.orderBy("frame_ts", "cycle_id"))
    followed = F.count("next_cycle_id").over(scanner)
    placed = neighbours.join(cycles.select("cycle_id", "scanner_id", "frame_ts"), "cycle_id")
    return placed.withColumn("train", place <= F.floor(followed * share)).drop("scanner_id", "frame_ts")


def fill_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that an open order is gone by its scanner's next good snapshot; no rows if nothing trains it."""
    replay = archive.replay_archive(spark, base_dir)
    neighbours = small(with_training_share(archive.neighbours(replay), replay.valid_table()), replay.n_cycles)
    scores = "cycle_id long, order_id string, probability double"
    examples = cut_lineage(fill_examples(replay.valid_rows(), neighbours, replay.polled))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=REGULARISATION),
    ]
    if examples.where("train").isEmpty():
        return spark.createDataFrame([], scores)
    model = Pipeline(stages=stages).fit(examples.where("train"))
    scored = model.transform(examples.where("not train"))
    return scored.select("cycle_id", "order_id", vector_to_array("probability")[1].alias("probability"))


def forecast_latest(history: DataFrame, min_rows: int = 8) -> DataFrame:
    """Forecast each market's latest pooled mean price from its earlier frames.

    The price before is the starting point. Two things are known about the next one: an absurd
    order lifts the mean for a few frames only, so after a spike the market's median is the better
    guess; and small steps tend to go on. Markets with fewer than ``min_rows`` prices are left out.
    """
    latest_first = Window.partitionBy(*MARKET).orderBy(F.desc("datetime"))
    prices = history.where("all_avg is not null").select(
        *MARKET, "datetime", F.col("all_avg").cast("double").alias("price"), F.row_number().over(latest_first).alias("back")
    )
    markets = prices.groupBy(*MARKET).agg(
        F.count("*").alias("n"),
        F.max("datetime").alias("target_datetime"),
        F.max(F.when(F.col("back") == 2, F.col("price"))).alias("last"),
        F.max(F.when(F.col("back") == 3, F.col("price"))).alias("before"),
        F.median(F.when(F.col("back") > 1, F.col("price"))).alias("usual"),
    )
    step = F.col("last") - F.col("before")
    forecast = (
        F.when(F.col("last") > SPIKE * F.col("usual"), F.col("usual"))
        .when(F.abs(step) < SMALL_STEP * F.col("before"), F.col("last") + DRIFT * step)
        .otherwise(F.col("last"))
    )
    return markets.where(F.col("n") >= min_rows).select(*MARKET, "target_datetime", forecast.alias("forecast"))


def price_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market's latest pooled mean price as its earlier frames foretell it."""
    return forecast_latest(archive.history_rows(spark, base_dir))
