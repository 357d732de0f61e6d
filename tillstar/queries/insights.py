"""Queries that analyze the drivers of profit and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import baskets, findings, timelines
from tillstar.queries.sql_parts import (
    AMOUNTS,
    MARGIN,
    WITH_CUSTOMERS,
    WITH_LOCATIONS,
    WITH_PRODUCTS,
    ratio,
    total,
)
from tillstar.sources.tables import read_star


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profitability below, at and above a 20% discount, per category."""
    return findings.discount_impact(read_star(spark, data_dir))


DISCOUNT_IMPACT_SQL = f"""
SELECT category, CASE WHEN discount < 0.2 THEN 'below' WHEN discount = 0.2 THEN 'at' ELSE 'above' END AS band,
    count(*) AS line_count, {AMOUNTS}, {MARGIN} AS profit_margin, avg((profit < 0)::INT) AS loss_share
FROM {WITH_PRODUCTS} GROUP BY ALL
"""


def discount_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability per category and discount level, to show where promotions become unprofitable."""
    return findings.discount_levels(read_star(spark, data_dir))


DISCOUNT_LEVELS_SQL = f"""
SELECT category, discount, count(*) AS line_count, {AMOUNTS}, {MARGIN} AS profit_margin,
    avg((profit < 0)::INT) AS loss_share
FROM {WITH_PRODUCTS} GROUP BY ALL
"""


def discount_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sub-category's profit with discounts capped at 20%."""
    return findings.discount_cap_impact(read_star(spark, data_dir))


DISCOUNT_CAP_IMPACT_SQL = f"""
SELECT sub_category, count(*) AS line_count, count(*) FILTER (is_capped) AS capped_lines,
    count(*) FILTER (discount >= 1) AS free_lines, {total("profit")} AS total_profit,
    coalesce(sum(sales * (discount - 0.2) / (1 - discount)) FILTER (is_capped), 0) AS recovered_profit,
    total_profit + recovered_profit AS capped_profit
FROM (SELECT *, discount > 0.2 AND discount < 1 AS is_capped FROM {WITH_PRODUCTS}) GROUP BY sub_category
"""


def large_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with sales of at least 2,000 and negative profit."""
    return findings.large_losses(read_star(spark, data_dir))


LARGE_LOSSES_SQL = """
SELECT row_id, order_id, order_date, product_id, product_name, category, sales, discount, profit
FROM fact_sales LEFT JOIN dim_products USING (product_id) WHERE sales >= 2000 AND profit < 0
"""


def loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-categories and states with negative total profit, along with their mean discount."""
    return findings.loss_makers(read_star(spark, data_dir))


LOSS_MAKERS_SQL = "UNION ALL".join(
    f"""
SELECT '{level}' AS level_name, {level} AS label, count(*) AS line_count, {AMOUNTS}, avg(discount) AS mean_discount
FROM {relation} GROUP BY {level} HAVING sum(profit) < 0
"""
    for level, relation in {
        "sub_category": WITH_PRODUCTS,
        "state": WITH_LOCATIONS,
    }.items()
)


def loss_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom three sub-categories in the five least profitable states, with their deep-discount profit."""
    return findings.loss_drilldown(read_star(spark, data_dir))


LOSS_DRILLDOWN_SQL = f"""
WITH worst AS (
    SELECT state, {total("profit")} AS state_profit FROM {WITH_LOCATIONS}
    GROUP BY state ORDER BY state_profit, state LIMIT 5)
SELECT state, sub_category, state_profit,
    row_number() OVER (PARTITION BY state ORDER BY sum(profit), sub_category)::INT AS rank_no,
    count(*) AS line_count, {AMOUNTS}, avg(discount) AS mean_discount,
    {total("if(discount > 0.2, profit, 0)")} AS deep_discount_profit
FROM {WITH_LOCATIONS} JOIN dim_products USING (product_id) JOIN worst USING (state)
GROUP BY state, sub_category, state_profit QUALIFY rank_no <= 3
"""


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of annual sales for each month, each quarter, and November and December combined."""
    return findings.seasonality(read_star(spark, data_dir))


SEASONALITY_SQL = f"""
WITH lines AS (
    SELECT year(order_date)::INT AS order_year, sales, unnest([
        strftime(order_date, 'M%m'), 'Q' || quarter(order_date), if(month(order_date) >= 11, 'NovDec', NULL)
    ]) AS period_name FROM fact_sales),
grid AS (
    SELECT year(order_date)::INT AS order_year, sum(sales) AS year_sales,
        unnest([printf('M%02d', m) FOR m IN range(1, 13)] || ['Q1', 'Q2', 'Q3', 'Q4', 'NovDec']) AS period_name
    FROM fact_sales GROUP BY 1)
SELECT order_year, period_name, {total("sales")} AS total_sales, {ratio("total_sales", "year_sales")} AS sales_share
FROM grid LEFT JOIN lines USING (order_year, period_name) GROUP BY order_year, period_name, year_sales
"""


def ship_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order share, mean shipping time and average order value per ship mode."""
    return findings.ship_mode_profile(read_star(spark, data_dir))


SHIP_MODE_PROFILE_SQL = """
SELECT ship_mode, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM fact_sales) AS order_share,
    avg(ship_date - order_date) AS mean_shipping_days, sum(sales) / total_orders AS average_order_value
FROM fact_sales GROUP BY ship_mode
"""


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by ship mode and lead time in days, with the cumulative share shipped."""
    return findings.shipping_lead_times(read_star(spark, data_dir))


SHIPPING_LEAD_TIMES_SQL = """
SELECT ship_mode, (ship_date - order_date)::INT AS shipping_days, count(*) AS line_count,
    sum(count(*)) OVER (PARTITION BY ship_mode ORDER BY shipping_days) / sum(count(*)) OVER (PARTITION BY ship_mode)
        AS shipped_share
FROM fact_sales GROUP BY ship_mode, shipping_days
"""


def repeat_rate_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate, grouped by the ship mode of each customer's first order."""
    return findings.repeat_rate_by_ship_mode(read_star(spark, data_dir))


REPEAT_RATE_BY_SHIP_MODE_SQL = """
SELECT first_ship_mode, count(*) AS customer_count, count(*) FILTER (orders > 1) AS repeat_customers,
    repeat_customers / customer_count AS repeat_rate
FROM (
    SELECT first(ship_mode ORDER BY order_date, row_id) AS first_ship_mode, count(DISTINCT order_id) AS orders
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY first_ship_mode
"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's sales share, average order value and order value uplift over the largest segment."""
    return findings.segment_profile(read_star(spark, data_dir))


SEGMENT_PROFILE_SQL = f"""
WITH segments AS (
    SELECT segment, {total("sales")} AS total_sales, count(DISTINCT order_id) AS total_orders,
        {ratio("sum(sales)", "sum(sum(sales)) OVER ()")} AS sales_share,
        total_sales / total_orders AS average_order_value
    FROM {WITH_CUSTOMERS} GROUP BY segment),
baseline AS (SELECT average_order_value FROM segments ORDER BY total_sales DESC, segment LIMIT 1)
SELECT *, {ratio("average_order_value", "FROM baseline")} - 1 AS order_value_uplift FROM segments
"""


def bundle_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value and margin between orders of up to five units and larger ones, to size a bundle offer."""
    return findings.bundle_order_values(read_star(spark, data_dir))


BUNDLE_ORDER_VALUES_SQL = f"""
SELECT band, count(DISTINCT order_id) AS total_orders, {AMOUNTS}, sum(sales) / total_orders AS average_order_value,
    {MARGIN} AS profit_margin
FROM (SELECT *, if(sum(quantity) OVER (PARTITION BY order_id) <= 5, 'up_to_5', 'above_5') AS band FROM fact_sales)
GROUP BY band
"""


def quantity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median line quantity, sales and margin, overall and split at the five-unit bundle threshold."""
    return findings.quantity_profile(read_star(spark, data_dir))


QUANTITY_PROFILE_SQL = f"""
SELECT band, count(*) AS line_count, avg(quantity) AS mean_quantity, median(quantity) AS median_quantity,
    {AMOUNTS}, {MARGIN} AS profit_margin
FROM (SELECT *, unnest(['all', if(quantity <= 5, 'up_to_5', 'above_5')]) AS band FROM fact_sales) GROUP BY band
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.find_product_associations(read_star(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_a, count(*) / b.orders AS confidence_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) > 1
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, sales and profit for customer cohorts defined by first order month."""
    return timelines.customer_cohorts(read_star(spark, data_dir))


CUSTOMER_COHORTS_SQL = f"""
WITH lines AS (
    SELECT *, last_day(min(order_date) OVER (PARTITION BY customer_id)) AS cohort_month,
        date_diff('month', cohort_month, order_date)::INT AS months_since
    FROM fact_sales WHERE customer_id IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1),
calendar AS (
    SELECT *, unnest(generate_series(date_diff('month', cohort_month, last_order)))::INT AS months_since
    FROM cohorts, (SELECT max(order_date) AS last_order FROM fact_sales))
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers, {AMOUNTS},
    active_customers / cohort_size AS retention_rate
FROM calendar LEFT JOIN lines USING (cohort_month, months_since) GROUP BY 1, 2, 3
"""


def shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of unshipped lines and sales per ship mode, for warehouse staffing."""
    return timelines.shipping_backlog(read_star(spark, data_dir))


SHIPPING_BACKLOG_SQL = f"""
WITH lines AS (FROM fact_sales WHERE ship_date >= order_date),
days AS (SELECT unnest(generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY))::DATE AS today FROM lines),
calendar AS (SELECT DISTINCT ship_mode AS mode, today FROM (SELECT DISTINCT ship_mode FROM lines), days)
SELECT mode AS ship_mode, today AS backlog_date, count(*) FILTER (order_date = today) AS lines_ordered,
    count(*) FILTER (ship_date = today) AS lines_shipped, count(*) FILTER (ship_date > today) AS open_lines,
    {total("if(ship_date > today, sales, 0)")} AS open_sales
FROM calendar LEFT JOIN lines ON mode = ship_mode AND today BETWEEN order_date AND ship_date GROUP BY mode, today
"""
