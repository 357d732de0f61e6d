"""Upsert feed records into star schema tables, keeping the latest record per key regardless of read order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.operators.checks import first_violation, line_rules
from tillstar.operators.cleaning import standardize
from tillstar.operators.duplicates import keep_latest
from tillstar.schema import CUSTOMERS, FACT, FEED, Table
from tillstar.streaming.job import MergingJob
from tillstar.streaming.tables import MergedTable

# Feed records are ordered by these columns. They are null on seed rows, so any feed record takes precedence.
VERSION_COLUMNS = ("landed_at", "feed_id")

REJECTED_DELIVERIES = Table(
    "refused_deliveries",
    StructType([*FEED.schema, StructField("reason", StringType())]),
)


def build_upsert_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    seed_path: str | None = None,
    ordered: bool = False,
) -> MergedTable:
    """Build a `MergedTable` that keeps the latest record for each key of `table`, along with its version columns."""
    versioned_table = Table(
        table.name,
        StructType([*table.schema, *(FEED.schema[name] for name in VERSION_COLUMNS)]),
    )
    deduplicate = partial(keep_latest, key=table.key, version=VERSION_COLUMNS)
    return MergedTable(
        spark, folder, versioned_table, deduplicate, table.key, seed_path, ordered
    )


class CustomerUpsert(MergingJob):
    """Upserts each customer's name and segment from their latest complete feed record (SCD Type 1).

    `seed_path` is the path of the initial dimension table.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_path: str | None = None):
        super().__init__(spark, folder)
        self.customers = build_upsert_table(spark, folder, CUSTOMERS, seed_path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardize(
            stream_df.select(*CUSTOMERS.columns, *VERSION_COLUMNS)
        ).dropna(subset=CUSTOMERS.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the dimension with the feed ID of each row's last update (null for seed rows)."""
        return self.customers.read().select(
            *CUSTOMERS.columns, F.col("feed_id").alias("last_feed_id")
        )


class FactMerge(MergingJob):
    """Upserts new and corrected order lines into the fact table by row ID.

    `seed_path` is the path of the initial fact table. Records with missing required values or out-of-range values
    are not applied and are stored once in `quarantine`. Customer and product IDs may be null.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_path: str | None = None):
        super().__init__(spark, folder)
        self.fact = build_upsert_table(spark, folder, FACT, seed_path)
        self.quarantine = MergedTable(
            spark, folder, REJECTED_DELIVERIES, lambda df: df.distinct(), "feed_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        nullable_columns = ("customer_id", "product_id")
        rules = line_rules(
            required=[name for name in FACT.columns if name not in nullable_columns],
            widths={},
        )
        return standardize(stream_df, *nullable_columns, "postal_code").withColumn(
            "reason", first_violation(rules)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.merge(batch_df.filter(F.isnull("reason")), batch_id)
        self.quarantine.merge(batch_df.filter(F.isnotnull("reason")), batch_id)

    def result(self) -> DataFrame:
        return self.fact.read().select(FACT.columns)
