"""Bucketed copies of the fact table and customers, the largest dimension, for shuffle-free joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import total
from tillstar.operators.frames import union_all
from tillstar.operators.skew import has_hot_key
from tillstar.schema import CUSTOMERS, FACT, Table
from tillstar.session import run_in_parallel
from tillstar.sinks import catalog
from tillstar.star import Star

LINES_PER_BUCKET = 20_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 50_000

_TABLES = (FACT, CUSTOMERS)
_BUCKET_KEY = CUSTOMERS.key
# Partition column of both tables: 1 if the customer is a hot key that would skew its bucket, otherwise 0.
_HOT_KEY_COLUMN = "heavy_customer"


@dataclass(frozen=True)
class CustomerBuckets:
    """The fact and customer tables in a catalog database, bucketed identically by customer key.

    Each bucket is read by a single task, so a hot key such as the guest account would cause a straggler
    in every join. Hot keys are stored in a separate partition that is read in regular file splits and
    joined by broadcast. There are at most four hot keys per bucket.
    """

    spark: SparkSession
    database: str

    def name(self, table: Table) -> str:
        return f"{self.database}.{table.name}_by_customer"

    def write(self, star: Star, folder: str, num_buckets: int | None = None) -> None:
        """Write both tables under `folder`. By default, the bucket count is derived from the fact table's size.

        The previous tables are replaced only after both writes complete, so they stay current if a write fails.
        """
        num_buckets = num_buckets or min(
            max(math.ceil(star.fact.count() / LINES_PER_BUCKET), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        is_hot_key = has_hot_key(star.fact, [_BUCKET_KEY], partitions=num_buckets)
        # Each task writes one whole bucket, and therefore one file, plus its share of the hot-key rows.
        partition_id = F.pmod(
            F.when(is_hot_key, F.spark_partition_id()).otherwise(F.hash(_BUCKET_KEY)),
            F.lit(num_buckets),
        )
        catalog.create_database(self.spark, self.database, folder)
        version = self._current_number() + 1

        def write_table(table: Table) -> None:
            name = catalog.versioned_name(self.name(table), version)
            catalog.drop_table(self.spark, name)
            df = star.table(table).select(
                *table.columns, is_hot_key.cast("int").alias(_HOT_KEY_COLUMN)
            )
            writer = storage.writer(df.repartitionById(num_buckets, partition_id))
            writer = (
                writer.partitionBy(_HOT_KEY_COLUMN)
                .bucketBy(num_buckets, _BUCKET_KEY)
                .sortBy(_BUCKET_KEY)
            )
            writer.saveAsTable(
                name,
                path=storage.next_version_path(
                    self.spark, _bucketed_table_path(folder, table)
                ),
            )

        run_in_parallel(self.spark, write_table, _TABLES)
        for table in _TABLES:
            catalog.switch_version(self.spark, self.name(table), version)

    def exists(self) -> bool:
        return any(
            self.spark.catalog.tableExists(self.name(table)) for table in _TABLES
        )

    def is_written(self, folder: str) -> bool:
        """Return whether both catalog names point to the current table versions under `folder`."""

        def is_stored_in_folder(table: Table) -> bool:
            version = catalog.current_version(self.spark, self.name(table))
            path = storage.current_version_path(
                self.spark, _bucketed_table_path(folder, table)
            )
            return bool(version and path) and self._location(
                table, version
            ) == storage.qualify_path(self.spark, path)

        return all(map(is_stored_in_folder, _TABLES))

    def lines(self) -> DataFrame:
        """Return every fact row with its customer's name and segment, or nulls if no customer matches."""
        return union_all(self._joined_parts())

    def segment_totals(self) -> DataFrame:
        """Aggregate customer count, line count, sales and profit by segment. Unmatched rows have a null segment."""
        aggregates = (
            F.count("*").alias("lines"),
            total("sales").alias("sales"),
            total("profit").alias("profit"),
        )
        customer_totals_df = union_all(
            df.groupBy(_BUCKET_KEY, "segment").agg(*aggregates)
            for df in self._joined_parts()
        )
        return customer_totals_df.groupBy("segment").agg(
            F.count(_BUCKET_KEY).alias("customer_count"),
            F.sum("lines").alias("line_count"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )

    def _current_number(self) -> int:
        return catalog.current_version(self.spark, self.name(FACT))

    def _joined_parts(self) -> tuple[DataFrame, DataFrame]:
        # Hot keys can differ between versions, so resolve the version once for both tables.
        version = self._current_number()
        (fact_df, hot_fact_df), (customers_df, hot_customers_df) = (
            self._parts(table, version) for table in _TABLES
        )
        return fact_df.join(customers_df, _BUCKET_KEY, "left"), hot_fact_df.join(
            F.broadcast(hot_customers_df), _BUCKET_KEY, "left"
        )

    def _parts(self, table: Table, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the regular rows from the bucketed table and the hot-key rows read directly from its files."""
        bucketed_df = self.spark.table(
            catalog.versioned_name(self.name(table), version)
        )
        unbucketed_df = self.spark.read.schema(bucketed_df.schema).parquet(
            self._location(table, version)
        )
        return bucketed_df.filter(F.col(_HOT_KEY_COLUMN) == 0).drop(
            _HOT_KEY_COLUMN
        ), unbucketed_df.filter(F.col(_HOT_KEY_COLUMN) == 1).drop(_HOT_KEY_COLUMN)

    def _location(self, table: Table, version: int) -> str:
        return catalog.table_location(
            self.spark, catalog.versioned_name(self.name(table), version)
        )


def _bucketed_table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}_by_customer"
