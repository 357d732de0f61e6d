"""Validate extract lines before loading them into the star schema.

Lines are standardized and deduplicated first. Lines that violate a validation rule are rejected next, followed
by all lines that still share a row id, because there is no way to tell which of them is correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.functions.money import total
from tillstar.functions.rows import any_of, explode_structs, make_struct
from tillstar.operators.checks import first_violation, line_rules
from tillstar.operators.cleaning import standardize
from tillstar.operators.duplicates import drop_duplicate_lines, mark_distinct, survivors
from tillstar.operators.frames import constant_rows
from tillstar.operators.skew import lookup_join
from tillstar.schema import CUSTOMERS, LOCATIONS, STAGING_COLUMNS

DUPLICATE_ROW_ID = "shared_row_id"
OUTCOMES = ("duplicate", "repeat", "broken_rule", DUPLICATE_ROW_ID, "loaded")


def _standardize_and_validate(staging: DataFrame) -> DataFrame:
    return mark_distinct(standardize(staging.select(*STAGING_COLUMNS))).withColumn(
        "reason", first_violation(line_rules())
    )


def validate_extract(staging: DataFrame) -> DataFrame:
    """Standardize and deduplicate an extract, setting `reason` on lines that violate a validation rule."""
    return survivors(_standardize_and_validate(staging))


def find_duplicate_row_ids(validated: DataFrame) -> DataFrame:
    """Return a materialized table of the row ids that occur on more than one valid line."""
    return storage.materialize(
        validated.filter(F.isnull("reason"))
        .groupBy("row_id")
        .count()
        .filter(F.col("count") > 1)
    )


def reject_duplicate_row_ids(
    validated: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Set `reason` on otherwise valid lines with a duplicate row id. Lines with a null `reason` can be loaded."""
    reason = F.coalesce("reason", F.when(F.isnotnull("count"), DUPLICATE_ROW_ID))
    return (
        lookup_join(validated, duplicate_ids, ["row_id"], "left")
        .withColumn("reason", reason)
        .drop("count")
    )


def reconcile(staging: DataFrame) -> DataFrame:
    """Return the line count, sales and profit per load outcome, covering every line of an extract."""
    outcome = F.col("outcome")
    line_count = F.col("lines")
    when_duplicate = F.when(F.isnotnull("kept_row_id"), "duplicate")
    first_copy = make_struct(
        outcome=when_duplicate.when(F.isnotnull("reason"), "broken_rule").otherwise(
            "loaded"
        ),
        lines=1,
    )
    other_copies = make_struct(
        outcome=when_duplicate.otherwise("repeat"), lines=F.col("copies") - 1
    )
    # Only lines that are still loadable need grouping by row id; the rest are aggregated directly by outcome.
    per_row_id = (
        _standardize_and_validate(staging)
        .select(
            "row_id", "sales", "profit", explode_structs([first_copy, other_copies])
        )
        .filter(line_count > 0)
        .groupBy(outcome, F.when(outcome == "loaded", F.col("row_id")))
        .agg(
            F.sum(line_count).alias("lines"),
            *(
                total(F.col(name) * line_count).alias(name)
                for name in ("sales", "profit")
            ),
        )
    )
    final_outcome = F.when(
        (outcome == "loaded") & (line_count > 1), DUPLICATE_ROW_ID
    ).otherwise(outcome)
    all_outcomes = constant_rows(
        staging.sparkSession, (make_struct(outcome=name, lines=0) for name in OUTCOMES)
    )
    return (
        per_row_id.select(final_outcome.alias("outcome"), "lines", "sales", "profit")
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.sum(line_count).alias("line_count"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )
    )


def constraint_report(staging: DataFrame) -> DataFrame:
    """Count violations per constraint in the cleaned lines. `load_allowed` is true only if there are none.

    Products cannot conflict: even a strict load takes a product's attributes from its latest line.
    """
    # Evaluate the rules before deduplicating, so that violation flags are shuffled instead of all the columns.
    violation_flags = {
        rule: any_of(columns.values()) for rule, columns in line_rules().items()
    }
    lines = drop_duplicate_lines(standardize(staging).withColumns(violation_flags))

    # Aggregate three grouping sets in one pass. In each set, the columns of the other two are null.
    grouping_sets = [["row_id"], CUSTOMERS.columns, LOCATIONS.columns]
    is_row_id_group = F.grouping("row_id") == 0
    variants = lines.groupingSets(
        grouping_sets, *(name for columns in grouping_sets for name in columns)
    ).agg(
        *(
            F.when(is_row_id_group, F.count_if(rule)).alias(rule)
            for rule in violation_flags
        ),
        F.when(is_row_id_group & (F.count("row_id") > 1), 1).alias("primary_key"),
    )
    violation_sums = [
        F.sum(rule).alias(rule) for rule in (*violation_flags, "primary_key")
    ]
    per_key = variants.groupBy(CUSTOMERS.key, LOCATIONS.key).agg(
        *violation_sums, (F.count("*") > 1).alias("has_variants")
    )
    counts = per_key.agg(
        *violation_sums,
        F.count_if(F.isnotnull(CUSTOMERS.key) & F.col("has_variants")).alias(
            "customer_conflict"
        ),
        F.count_if(F.isnotnull(LOCATIONS.key) & F.col("has_variants")).alias(
            "location_conflict"
        ),
    )
    return counts.fillna(0).select(
        explode_structs(
            make_struct(rule_name=rule, violations=F.col(rule))
            for rule in counts.columns
        ),
        (F.greatest(*counts.columns) == 0).alias("load_allowed"),
    )
