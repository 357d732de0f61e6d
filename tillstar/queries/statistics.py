"""Exact and approximate statistics on the distributions and correlations of fact table measures."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import correlation, distributions, quartiles, sketches
from tillstar.operators.frames import with_line_metrics
from tillstar.queries.sql_parts import WITH_PRODUCTS, ratio
from tillstar.schema import FACT
from tillstar.sources.tables import read_star, read_table


def _categorized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star(spark, data_dir).lines(
        "row_id", "category", "sales", "discount", "profit"
    )


def _values_sql(*metrics: str, lines: str = "fact_sales") -> str:
    """Build SQL that unpivots `metrics` into `amount` and its value in integer minor units of 0.0001 (`ticks`)."""
    return " UNION ALL ".join(
        f"SELECT row_id, '{name}' AS metric, {name} AS amount, ({name} * 10000)::BIGINT AS ticks FROM {lines}"
        for name in metrics
    )


# Quartiles and IQR fences are multiples of 1/4 and 1/8 of a minor unit, which doubles represent exactly.
_FENCED = f"""
amounts AS ({_values_sql("sales", "profit", "discount")}),
boxes AS (SELECT metric, quantile_cont(ticks, [0.25, 0.5, 0.75]) AS q FROM amounts GROUP BY metric),
fenced AS (
    SELECT *, CASE WHEN ticks < q[1] - 1.5 * (q[3] - q[1]) THEN 'low'
                   WHEN ticks > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' END AS side
    FROM amounts JOIN boxes USING (metric))"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for sales, profit and discount."""
    return quartiles.box_stats(read_table(spark, data_dir, FACT))


BOX_STATS_SQL = f"""
WITH {_FENCED}
SELECT metric, count(*) AS value_count, min(ticks) / 1e4 AS min_value, q[1] / 1e4 AS q1, q[2] / 1e4 AS median,
    q[3] / 1e4 AS q3, max(ticks) / 1e4 AS max_value,
    least(min(ticks) FILTER (side IS NULL), q[1]) / 1e4 AS lower_whisker,
    greatest(max(ticks) FILTER (side IS NULL), q[3]) / 1e4 AS upper_whisker, count(side) AS outlier_count
FROM fenced GROUP BY metric, q
"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose sales, profit or discount falls outside the 1.5 * IQR fences."""
    return quartiles.outliers(read_table(spark, data_dir, FACT))


OUTLIER_ROWS_SQL = f"""
WITH {_FENCED}
SELECT row_id, metric, amount AS metric_value, side FROM fenced WHERE side IS NOT NULL
"""


def _binned_sql(lines: str) -> str:
    return f"""
amounts AS ({_values_sql("sales", "profit", lines=lines)}),
axes AS (
    SELECT metric, if(min(ticks) = max(ticks), 5000, 0) AS pad, min(ticks) - pad AS lo, max(ticks) + pad AS hi
    FROM amounts GROUP BY metric),
binned AS (
    SELECT row_id, metric, least(50 * (ticks - lo) // (hi - lo), 49)::INT AS bin_no
    FROM amounts JOIN axes USING (metric))"""


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of sales and profit."""
    return distributions.histograms(read_table(spark, data_dir, FACT))


HISTOGRAMS_SQL = f"""
WITH {_binned_sql("fact_sales")}
SELECT metric, bin_no, (lo + bin_no * (hi - lo) / 50) / 1e4 AS bin_low,
    (lo + (bin_no + 1) * (hi - lo) / 50) / 1e4 AS bin_high, count(row_id) AS line_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM axes) LEFT JOIN binned USING (metric, bin_no)
GROUP BY ALL
"""


def _grid_sql(*axis_columns: str) -> str:
    return f"""
WITH {_binned_sql(WITH_PRODUCTS)}
SELECT category, {", ".join(axis_columns)}, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_count
FROM {WITH_PRODUCTS}
JOIN (SELECT row_id, bin_no AS sales_bin FROM binned WHERE metric = 'sales') USING (row_id)
JOIN (SELECT row_id, bin_no AS profit_bin FROM binned WHERE metric = 'profit') USING (row_id)
GROUP BY ALL
"""


def sales_profit_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of sales vs. profit per category, to avoid plotting one point per row."""
    return distributions.sales_profit_grid(_categorized_lines(spark, data_dir))


SALES_PROFIT_GRID_SQL = _grid_sql("sales_bin", "profit_bin")


def discount_profit_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of discount vs. profit per category, to show where discounts become unprofitable."""
    return distributions.discount_profit_grid(_categorized_lines(spark, data_dir))


DISCOUNT_PROFIT_GRID_SQL = _grid_sql("discount", "profit_bin")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density estimates of sales and profit, scaled to overlay the histograms."""
    return distributions.density_curves(read_table(spark, data_dir, FACT))


DENSITY_CURVES_SQL = f"""
WITH amounts AS (SELECT metric, amount::DOUBLE AS v FROM ({_values_sql("sales", "profit")})),
shapes AS (
    SELECT metric, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM amounts GROUP BY metric HAVING lo < hi),
points AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point_no FROM shapes)),
heights AS (
    SELECT metric, point_no, x, sum(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())) * (hi - lo) / 50) AS y
    FROM points JOIN amounts USING (metric) GROUP BY ALL)
SELECT metric, point_no::INT AS point_no, x, if(y < 1e-9, 0, y) AS height FROM heights
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the six numeric order line measures."""
    return correlation.correlation_matrix(
        with_line_metrics(read_table(spark, data_dir, FACT))
    )


CORRELATION_MATRIX_SQL = f"""
WITH numbers AS (
    SELECT *, ship_date - order_date AS shipping_days, {ratio("profit", "sales")} AS profit_margin FROM fact_sales)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count({a}::DOUBLE + {b}) AS pair_count, "
    f"nullif(corr({a}, {b}), 'NaN') AS r FROM numbers"
    for a, b in product(correlation.NUMERIC_COLUMNS, repeat=2)
)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of sales, profit and discount per category, with at most 0.05% rank error."""
    return sketches.approximate_quartiles(
        _categorized_lines(spark, data_dir), by=["category"]
    )


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of sales and profit per category, within 1% of the exact values."""
    return distributions.density_curves(
        _categorized_lines(spark, data_dir), by=["category"], exact=False
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by region and year, with subtotals."""
    return sketches.approximate_order_counts(
        read_star(spark, data_dir), by=["region", "order_year"]
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of order lines, without counting every product."""
    return sketches.frequent_values(read_table(spark, data_dir, FACT), "product_id")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 2,000 rows per category, small enough for scatter plots."""
    return sketches.stratified_sample(
        _categorized_lines(spark, data_dir), by="category"
    )
