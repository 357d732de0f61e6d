"""Streaming ingestion: parse CSV exports and deduplicate order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from tillstar.functions.money import total
from tillstar.functions.rows import any_null
from tillstar.operators.cleaning import standardize
from tillstar.operators.duplicates import mark_distinct, survivors
from tillstar.schema import CSV_LINES, FEED, SALE_KEY, STAGING, Table, schema_of
from tillstar.sinks.layouts import TABLE_COLUMN, TableSplit
from tillstar.sources.csv_files import CSV_QUARANTINE, parse_csv_lines
from tillstar.streaming.job import MergingJob, StreamJob
from tillstar.streaming.tables import MergedTable

DEDUPLICATED_LINES = Table("surviving_lines", FEED.schema)
DELIVERED_SALES = Table("delivered_sales", schema_of(SALE_KEY, feed_id=LongType()))


class CsvIngestion(StreamJob):
    """Appends valid lines from incoming CSV exports to staging and quarantines the rest with a rejection reason.

    Both tables are partitions of one file sink, so each micro-batch is committed to both atomically.
    """

    source = CSV_LINES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        routed_df = TableSplit(STAGING, CSV_QUARANTINE).route(
            parse_csv_lines(stream_df)
        )
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy(TABLE_COLUMN)
            .option("path", self._path)
        )

    def staging(self) -> DataFrame:
        """Return the accepted lines with their source file name and line number."""
        return self._read(STAGING).select("file_name", "line_no", *STAGING.columns)

    def quarantine(self) -> DataFrame:
        return self._read(CSV_QUARANTINE).select(CSV_QUARANTINE.columns)

    @property
    def _path(self) -> str:
        return f"{self.folder}/tables"

    def _read(self, table: Table) -> DataFrame:
        schema = StructType([*STAGING.schema, *CSV_QUARANTINE.schema]).add(
            TABLE_COLUMN, "string"
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self._path)
            .filter(F.col(TABLE_COLUMN) == table.name)
        )

    def result(self) -> DataFrame:
        """Return accepted and rejected line counts per file, with sales and profit totals for the accepted lines."""
        lines_df = self.staging().unionByName(
            self.quarantine(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias("accepted_lines"),
            F.count("reason").alias("rejected_lines"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )


class LineDeduplication(MergingJob):
    """Deduplicates a feed by sale key, keeping the records with the lowest row ID even if they arrive late.

    A record with a null in any compared column is never treated as a duplicate and passes through to `survivors`
    unchanged. Redelivered copies of the same record are counted once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.survivors = MergedTable(
            spark,
            folder,
            DEDUPLICATED_LINES,
            lambda df: survivors(mark_distinct(df)),
            key="order_id",
        )
        self.deliveries = MergedTable(
            spark, folder, DELIVERED_SALES, lambda df: df.distinct(), key="feed_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardize(stream_df, "customer_id", "product_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.survivors.merge(batch_df, batch_id)
        self.deliveries.merge(_drop_null_keys(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return each sale's retained row ID and its counts of received and dropped records."""
        received_df = self.deliveries.read().select(*SALE_KEY, "feed_id")
        deduplicated_df = _drop_null_keys(self.survivors.read()).select(
            *SALE_KEY, "row_id"
        )
        return (
            received_df.unionByName(deduplicated_df, allowMissingColumns=True)
            .groupBy(*SALE_KEY)
            .agg(
                F.min("row_id").alias("kept_row_id"),
                F.count("feed_id").alias("delivery_count"),
                (F.count("feed_id") - F.count("row_id")).alias("dropped_count"),
            )
        )


def _drop_null_keys(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~any_null([*SALE_KEY, "row_id"]))
