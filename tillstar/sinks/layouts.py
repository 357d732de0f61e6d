"""Physical table layouts. Sorting Parquet files enables data skipping, so filtered queries read less."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar import storage
from tillstar.functions.lines import order_year
from tillstar.schema import FACT, LOCATIONS, PRODUCTS, Table

YEAR_COLUMN = "order_year"
TABLE_COLUMN = "table_name"

# The columns that dashboards filter each dimension by, coarsest first.
FILTER_COLUMNS = {
    PRODUCTS: ("category", "sub_category"),
    LOCATIONS: ("region", "state"),
}


@dataclass(frozen=True)
class TableSplit:
    """Two tables written in a single pass as two partitions of one folder.

    Rows with a non-null `marker` column are routed to `set_aside`, and all other rows to `kept`.
    """

    kept: Table
    set_aside: Table
    marker: str = "reason"

    @property
    def both(self) -> Table:
        """A table definition with the merged schema shared by the files of both tables."""
        fields = {
            field.name: field for field in (*self.kept.schema, *self.set_aside.schema)
        }
        return Table(self.kept.name, StructType(list(fields.values())))

    def route(self, df: DataFrame) -> DataFrame:
        """Select the columns of both tables and add each row's target table name as the partition column."""
        target_table = F.when(F.isnull(self.marker), self.kept.name).otherwise(
            self.set_aside.name
        )
        return df.select(*self.both.columns, target_table.alias(TABLE_COLUMN))

    def write(self, df: DataFrame, path: str) -> None:
        storage.writer(self.route(df)).partitionBy(TABLE_COLUMN).save(path)


@dataclass(frozen=True)
class HashPartition:
    """One of a table's `parts` hash partitions. Its `lines` are a representative sample of the date distribution."""

    lines: DataFrame
    parts: int


def write_by_order_date(
    fact_df: DataFrame, path: str, sample: HashPartition | None = None
) -> None:
    """Write the fact table partitioned by order year, with each file covering a narrow date range.

    The range key includes the row id, so even a single high-volume day is spread across tasks. Spark evaluates
    `fact_df` twice, first to find the range boundaries. If given, `sample` supplies the boundaries instead.
    """
    sort_columns = (YEAR_COLUMN, "order_date", "ship_date", FACT.key)
    df = fact_df.withColumn(YEAR_COLUMN, order_year())
    bounds = _date_bounds(sample) if sample and sample.parts > 1 else []
    partitioned_df = (
        _repartition_by_bounds(df, bounds)
        if bounds
        else df.repartitionByRange(*sort_columns)
    )
    storage.writer(partitioned_df.sortWithinPartitions(*sort_columns)).partitionBy(
        YEAR_COLUMN
    ).save(path)


def _with_range_key(df: DataFrame) -> DataFrame:
    """Add `_moment`: the order date in epoch days, salted with a fractional row id hash to spread each day's rows."""
    return df.withColumn(
        "_moment", F.unix_date("order_date") + F.hash(FACT.key) / 2**32
    )


def _date_bounds(sample: HashPartition) -> list[float]:
    """Estimate the range key boundaries for `sample.parts` equal-sized ranges. An empty sample yields none."""
    probabilities = [i / sample.parts for i in range(1, sample.parts)]
    return sorted(
        set(
            _with_range_key(sample.lines).approxQuantile(
                "_moment", probabilities, relativeError=0.01 / sample.parts
            )
        )
    )


def _repartition_by_bounds(df: DataFrame, bounds: list[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_moment", outputCol="_range"
    )
    bucketized_df = bucketizer.transform(_with_range_key(df)).drop("_moment")
    return bucketized_df.repartitionById(
        len(bounds) + 1, F.col("_range").cast("int")
    ).drop("_range")


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], key: str) -> None:
    """Write rows clustered by `columns`, so that filters on them can skip most files using file statistics.

    The unique `key` is appended to the range key, so even a heavily skewed value is spread across tasks.
    """
    storage.writer(
        df.repartitionByRange(*columns, key).sortWithinPartitions(*columns, key)
    ).save(path)


def write_table(
    table: Table, df: DataFrame, path: str, sample: HashPartition | None = None
) -> None:
    """Write a table in the layout suited to its query pattern. For the fact table, `sample` saves a pass over `df`."""
    if table is FACT:
        write_by_order_date(df, path, sample)
    elif table in FILTER_COLUMNS:
        write_clustered(df, path, FILTER_COLUMNS[table], table.key)
    else:
        storage.writer(df).save(path)
