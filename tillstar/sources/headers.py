"""Validate the headers of incoming files before loading them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import as_column_name, strip_byte_order_mark
from tillstar.operators.frames import union_all
from tillstar.schema import STAGING_COLUMNS


def build_header_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report each non-empty header's normalized name, flagging staging columns and name collisions within a file.

    `sources` maps each source name to a DataFrame with `file_name` and `headers` columns.
    """
    column_name = F.col("column_name")
    files_df = union_all(
        df.withColumn("source_name", F.lit(source)) for source, df in sources.items()
    )
    name_window = Window.partitionBy("source_name", "file_name", column_name)
    return (
        files_df.select("source_name", "file_name", F.posexplode("headers"))
        .select(
            "source_name",
            "file_name",
            (F.col("pos") + 1).alias("column_no"),
            strip_byte_order_mark(F.col("col")).alias("header_text"),
        )
        .filter(F.col("header_text") != "")
        .withColumn("column_name", as_column_name(F.col("header_text")))
        .withColumns(
            {
                "is_known": column_name.isin(*STAGING_COLUMNS),
                "clashes": F.count("*").over(name_window) > 1,
            }
        )
    )
