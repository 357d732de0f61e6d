"""Exploratory data analysis: prepare one DataFrame of order lines and compute the data for every chart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.lines import shipping_days
from tillstar.functions.money import total
from tillstar.functions.rows import make_struct
from tillstar.operators import distributions, profiling, reports
from tillstar.operators.correlation import correlation_matrix
from tillstar.operators.duplicates import (
    keep_first,
    keep_first_with_count,
    split_duplicate_candidates,
)
from tillstar.operators.frames import (
    constant_rows,
    melt_totals,
    union_all,
    with_line_metrics,
)
from tillstar.operators.quartiles import box_stats
from tillstar.schema import FACT, LINE_COLUMNS, LOCATIONS
from tillstar.session import run_in_parallel
from tillstar.star import Star

log = logging.getLogger(__name__)

# Report sections that require line-level data.
LINE_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "box_stats": box_stats,
    "correlation_matrix": correlation_matrix,
    "column_profile": profiling.column_profile,
    "monthly_detail": reports.monthly_detail,
    "top_product": lambda lines: reports.best_selling(Star.flat(lines), "product_name"),
}
# Sections that also require the min, max and dispersion of sales and profit.
SCALED_SECTIONS: dict[str, Callable[..., DataFrame]] = {
    "density_curves": distributions.density_curves,
    "histograms": distributions.histograms,
    "sales_profit_grid": distributions.sales_profit_grid,
    "discount_profit_grid": distributions.discount_profit_grid,
}
# Sections derived from the much smaller 'monthly_detail' table.
SUMMARY_SECTIONS: dict[str, Callable[[Star], DataFrame]] = {
    "category": reports.category_summary,
    "sub_category": partial(reports.sales_ranking, label="sub_category"),
    "month": reports.monthly_trend,
    "state": reports.state_summary,
    "top_state": partial(reports.best_selling, label="state"),
    "bottom_state": partial(reports.least_profitable, label="state"),
}
SUMMED_SECTIONS = (
    "category",
    "sub_category",
    "top_product",
    "top_state",
    "bottom_state",
    "month",
)


@dataclass(frozen=True)
class AnalysisFrame:
    """Deduplicated order lines with shipping days and margin, plus row counts before and after deduplication."""

    lines: DataFrame
    lines_loaded: int
    row_count: int

    @property
    def counts(self) -> dict[str, int]:
        return {
            "lines_loaded": self.lines_loaded,
            "duplicates_removed": self.lines_loaded - self.row_count,
            "row_count": self.row_count,
            "column_count": len(self.lines.columns),
        }


def _deduplicate_star_lines(star: Star) -> DataFrame:
    """Apply `keep_first_with_count` to the star, joining each dimension once and keeping names out of the dedup shuffle.

    Duplicates of a sale share their customer and product, so only the location join can drop a subset of them.
    """
    deduplicated = keep_first_with_count(
        star.lines(*FACT.columns, *LOCATIONS.attributes)
    )
    return star.with_fact(deduplicated).lines(*LINE_COLUMNS, "line_count")


def prepare_frame(source: Star | DataFrame) -> AnalysisFrame:
    """Deduplicate order lines from a star schema or a flat fallback source, and add line metrics for analysis.

    The result is materialized in the shared folder, so its joins run once and each report section reads only
    the columns it needs.
    """
    deduplicated = (
        _deduplicate_star_lines(source)
        if isinstance(source, Star)
        else keep_first_with_count(source)
    )
    materialized = storage.materialize(
        with_line_metrics(deduplicated), "analysis_frame"
    )
    lines_loaded, row_count = materialized.agg(
        F.sum("line_count"), F.count("*")
    ).first()
    prepared = AnalysisFrame(
        materialized.drop("line_count"), lines_loaded or 0, row_count
    )
    log.info(
        "analysis frame: %(lines_loaded)d lines loaded, %(duplicates_removed)d duplicates removed, "
        "final shape %(row_count)d x %(column_count)d",
        prepared.counts,
    )
    return prepared


def explore(source: Star | DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the full exploratory report for a star schema or flat order lines as the next version of `folder`.

    Returns the stored tables by name.
    """
    frame = prepare_frame(source)
    spark = frame.lines.sparkSession
    path = storage.next_version_path(spark, folder)
    log.info("writing the study to %s", path)

    def write_sections(
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        tables = run_in_parallel(
            spark,
            lambda name: storage.store(builders[name](), f"{path}/{name}"),
            builders,
        )
        return dict(zip(builders, tables))

    moments = storage.checkpoint(distributions.compute_moments(frame.lines))
    report = write_sections(
        {name: partial(builder, frame.lines) for name, builder in LINE_SECTIONS.items()}
        | {
            name: partial(builder, frame.lines, moments=moments)
            for name, builder in SCALED_SECTIONS.items()
        }
    )
    monthly_detail = Star.flat(report["monthly_detail"])
    derived_sections = {
        **{
            name: partial(builder, monthly_detail)
            for name, builder in SUMMARY_SECTIONS.items()
        },
        "duplicates": partial(constant_rows, spark, [make_struct(**frame.counts)]),
        "missing_values": partial(
            profiling.incomplete_columns, report["column_profile"]
        ),
    }
    return report | write_sections(derived_sections)


def product_summary(lines: DataFrame) -> DataFrame:
    """Summarize flat order lines by category and product name: lines read, duplicates removed and deduplicated totals."""
    group_columns = ["category", "product_name"]
    read_flag = F.lit(True).alias("as_read")
    metrics = {
        "as_kept": F.lit(True),
        "sales": F.col("sales"),
        "profit": F.col("profit"),
        "days": shipping_days(),
    }
    metric_columns = [value.alias(name) for name, value in metrics.items()]
    metrics_if_unique = [
        F.when(F.col("is_single"), value).alias(name) for name, value in metrics.items()
    ]
    flagged_lines, duplicate_candidates = split_duplicate_candidates(lines)
    lines_read = F.count("as_read")
    return (
        flagged_lines.select(*group_columns, read_flag, *metrics_if_unique)
        .unionByName(
            keep_first(duplicate_candidates).select(*group_columns, *metric_columns),
            allowMissingColumns=True,
        )
        .groupBy(group_columns)
        .agg(
            lines_read.alias("lines_read"),
            (lines_read - F.count("as_kept")).alias("duplicates_removed"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
            F.avg("days").alias("mean_shipping_days"),
        )
    )


def summed_sections(report: dict[str, DataFrame]) -> DataFrame:
    """Union a report's sales and profit sections into a long-format table by `section_name`, `label` and `metric`."""

    def to_long_format(name: str) -> DataFrame:
        section = report[name]
        id_columns = F.lit(name).alias("section_name"), F.col(section.columns[0]).cast(
            "string"
        ).alias("label")
        is_long_format = "metric" in section.columns
        return (
            section.select(*id_columns, "metric", "amount")
            if is_long_format
            else melt_totals(section, *id_columns)
        )

    return union_all(map(to_long_format, SUMMED_SECTIONS))
