"""Streaming aggregates. Each micro-batch adds its increments to a small table without re-aggregating earlier input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from tillstar.functions.rows import any_of, explode_structs, make_struct
from tillstar.operators.checks import line_rules
from tillstar.operators.measures import with_ratios
from tillstar.operators.series import with_year_to_date
from tillstar.schema import FACT, MONEY_TOTAL, Table, schema_of
from tillstar.session import cached
from tillstar.star import Star
from tillstar.streaming.job import MergingJob
from tillstar.streaming.merges import VERSION_COLUMNS, build_upsert_table
from tillstar.streaming.tables import MergedTable

# A record is late if it lands more than this many days after its order date.
LATE_AFTER_DAYS = 7

_AMOUNT_TYPES = {"total_sales": MONEY_TOTAL, "total_profit": MONEY_TOTAL}
_ARRIVAL_COUNT_TYPES = dict.fromkeys(
    [
        "row_count",
        "delivery_count",
        "late_count",
        "missing_postal_count",
        "range_violation_count",
    ],
    LongType(),
)

COUNTED_LINES = Table(
    "counted_lines",
    schema_of(["row_id", "order_date", "sales", "profit"]),
    key="row_id",
)
DAILY_SALES = Table(
    "daily_sales",
    schema_of(
        ["order_date"], line_count=LongType(), **_AMOUNT_TYPES, sales_ytd=MONEY_TOTAL
    ),
)
DAILY_ARRIVALS = Table(
    "daily_arrivals", schema_of(landed_date=DateType(), **_ARRIVAL_COUNT_TYPES)
)


def _sum_by_group(
    df: DataFrame, by: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    return df.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns)
    )


def compute_batch_increments(
    stream_df: DataFrame, by: Sequence[str], distinct_column: str, **sums: Column
) -> DataFrame:
    """Compute each batch's increments per group: partial `sums`, and `new_members` for first-seen distinct values.

    This gives an exact distinct count of `distinct_column`. `dropDuplicates` would send all duplicates of a
    value to one task, whereas an aggregation combines them before the shuffle. The state tracks the first and
    last batch of each value, which is new while the two match. Each batch's sums use a separate grouping key.
    """
    batch_timestamp = F.col("batch")
    member_struct = make_struct(
        member=F.col(distinct_column), sums_of=None, **dict.fromkeys(sums)
    )
    sums_struct = make_struct(member=None, sums_of=batch_timestamp, **sums)
    return (
        stream_df.withColumn("batch", F.current_timestamp())
        .select(*by, batch_timestamp, explode_structs([member_struct, sums_struct]))
        .groupBy(*by, "member", "sums_of")
        .agg(
            (F.min(batch_timestamp) == F.max(batch_timestamp)).alias("is_new"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .filter("is_new")
        .select(*by, *sums, F.isnotnull("member").cast("long").alias("new_members"))
    )


class DailySales(MergingJob):
    """Daily and year-to-date sales by order date, counting only the latest version of each order line.

    Counted lines are stored sorted by row ID, so each batch reads only the key ranges it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = build_upsert_table(spark, folder, COUNTED_LINES, ordered=True)
        self.days = MergedTable(spark, folder, DAILY_SALES, self._combine_days)

    @staticmethod
    def _combine_days(df: DataFrame) -> DataFrame:
        daily_df = _sum_by_group(
            df, ["order_date"], ["line_count", *_AMOUNT_TYPES]
        ).filter(F.col("line_count") > 0)
        return with_year_to_date(daily_df, [], "order_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*COUNTED_LINES.columns, *VERSION_COLUMNS).dropna(
            subset=COUNTED_LINES.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's lines, retract their previous contributions to the daily totals, and add their current ones."""

        def to_signed_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
            amounts = (
                (F.col(name) * sign).alias(f"total_{name}")
                for name in ("sales", "profit")
            )
            return lines_df.select(
                "order_date", F.lit(sign).alias("line_count"), *amounts
            )

        with cached(self.lines.combine(batch_df)) as updates_df:
            self.lines.merge(updates_df, batch_id)
            before_df = self.lines.rows_before(batch_id, updates_df)
            after_df = self.lines.combine(before_df.unionByName(updates_df))
            self.days.merge(
                to_signed_deltas(before_df, -1).unionByName(
                    to_signed_deltas(after_df, 1)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.days.read()


class ArrivalQuality(MergingJob):
    """Counts per landing date of rows, distinct records, late records, missing postal codes and range violations."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = MergedTable(
            spark,
            folder,
            DAILY_ARRIVALS,
            lambda df: _sum_by_group(df, ["landed_date"], _ARRIVAL_COUNT_TYPES),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        landed_date = F.col("landed_at").cast("date")
        new_record_count = F.col("new_members")
        violations = {
            "late_count": F.datediff(landed_date, "order_date") > LATE_AFTER_DAYS,
            "missing_postal_count": F.isnull("postal_code"),
            "range_violation_count": any_of(line_rules()["range"].values()),
        }
        flagged_df = stream_df.withColumns({"landed_date": landed_date, **violations})
        increments_df = compute_batch_increments(
            flagged_df, ["landed_date", *violations], "feed_id", row_count=F.lit(1)
        )
        return increments_df.withColumns(
            {
                "delivery_count": new_record_count,
                **{name: F.when(F.col(name), new_record_count) for name in violations},
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class LiveMeasures(MergingJob):
    """Dashboard KPIs grouped by the `by` columns, computed from a stream of fact rows and static dimensions."""

    source = FACT

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        star: Star,
        by: Sequence[str] = ("region", "category"),
    ):
        super().__init__(spark, folder)
        self.star, self.by = star, by
        ratio_types = dict.fromkeys(
            ["profit_margin", "average_order_value"], DoubleType()
        )
        table = Table(
            "live_measures",
            schema_of(by, **_AMOUNT_TYPES, total_orders=LongType(), **ratio_types),
        )
        self.measures = MergedTable(
            spark,
            folder,
            table,
            lambda df: with_ratios(
                _sum_by_group(df, by, [*_AMOUNT_TYPES, "total_orders"])
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        enriched_df = self.star.add_attributes(stream_df, self.by)
        increments_df = compute_batch_increments(
            enriched_df,
            self.by,
            "order_id",
            total_sales=F.col("sales"),
            total_profit=F.col("profit"),
        )
        return increments_df.withColumnRenamed("new_members", "total_orders")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.measures.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.measures.read()
