"""Source tables read with fixed schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reads are lazy, so filters and projections of later steps reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortrec.schemas import SOURCE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source as a stream of files.

    The file source lists a folder, so a single-file dataset is addressed by a
    one-character glob on its own name; a folder of part files works the same.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


@dataclass(frozen=True)
class Sources:
    """The raw inputs of the job, one DataFrame per table."""

    feed_events: DataFrame
    buyer_accounts: DataFrame
    buyer_orders: DataFrame
    order_shipments: DataFrame
    order_products: DataFrame
    branches: DataFrame
    holdout_users: DataFrame
    similarity_responses: DataFrame


def load_sources(spark: SparkSession, base: str) -> Sources:
    return Sources(**{name: read_table(spark, base, name) for name in SOURCE_SCHEMAS})


def register_views(spark: SparkSession, base: str) -> None:
    """Register every source table as a temporary view under its own name."""
    for name in SOURCE_SCHEMAS:
        read_table(spark, base, name).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL text over registered tables and return its result, column names included."""
    return spark.sql(query)
