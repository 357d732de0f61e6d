"""Reader for corpus tables, stored in a single directory as `<table name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar import storage

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

_BYTES_PER_SPLIT = 128 * 2**20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns. A single small documents file is repartitioned to use all cores instead of one."""
    path = storage.require_path(spark, f"{data_dir}/{table}.parquet")
    df = spark.read.parquet(path).select(*COLUMNS[table])
    if (
        table == "documents"
        and storage.is_file(spark, path)
        and storage.size_in_bytes(spark, path) < _BYTES_PER_SPLIT
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df
