"""Catalogue namespaces that hold an order book and a market history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookflow.plans.archive import replay_archive, store_book, store_history
from bookflow.session import scratch_path
from bookflow.sinks.tables import history_ddl
from bookflow.sources.tables import BOOK

TABLES = {"orders": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BOOK.fields), "history": history_ddl()}


def set_up(spark: SparkSession, namespace: str, location: str, reset: bool = False) -> None:
    """Create what is missing of a namespace and its tables; filled tables stay.

    ``reset`` drops the two tables first, with their rows. A new namespace keeps its data in
    ``location``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for name, columns in TABLES.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({columns}) USING parquet")


def contents(spark: SparkSession, namespaces: list[str]) -> DataFrame:
    """Columns, types and row counts of the tables, as the catalogue has them."""
    found = []
    for namespace in namespaces:
        for name in TABLES:
            table = spark.table(f"`{namespace}`.`{name}`")
            rows = table.count()
            found += [(namespace, name, f.name, f.dataType.simpleString(), rows) for f in table.schema.fields]
    return spark.createDataFrame(found, "namespace string, table_name string, column_name string, data_type string, row_count long")


def market_namespaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill a production and a dev namespace from the archive, then set up both again, dev with a reset."""
    names = ["production", "dev"]
    # Both tables come from one replay, so which cycles are valid is settled once.
    replay = replay_archive(spark, base_dir)
    rows = {
        "orders": store_book(replay, scratch_path(spark, "order_book")).rows(),
        "history": store_history(replay, scratch_path(spark, "market_history")),
    }
    for namespace in names:
        set_up(spark, namespace, scratch_path(spark, namespace))
        for name, table in rows.items():
            table.write.insertInto(f"`{namespace}`.`{name}`", overwrite=True)
    for namespace in names:
        set_up(spark, namespace, scratch_path(spark, namespace), reset=namespace == "dev")
    return contents(spark, names)
