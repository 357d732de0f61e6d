"""Queries that inspect CSV exports and workbooks before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.operators.frames import union_all
from tillstar.plans.staging import store_workbooks
from tillstar.queries.sql_parts import NUMBER_FORM, PARSED_LINES, SPLIT_LINES
from tillstar.queries.workspace import create_scratch_warehouse
from tillstar.schema import CSV_LINES, WORKBOOK_FILES
from tillstar.sources import csv_files, csv_inference, fallback, workbooks
from tillstar.sources.headers import build_header_report
from tillstar.sources.tables import read_star, read_table, table_path


def _workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_workbook_files(spark, table_path(data_dir, WORKBOOK_FILES))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every CSV line that a load would reject, with the reason, and return the quarantine table."""
    parsed_df = csv_files.parse_csv_lines(read_table(spark, data_dir, CSV_LINES))
    return create_scratch_warehouse(spark, data_dir).replace(
        csv_files.CSV_QUARANTINE, csv_files.get_rejected_lines(parsed_df)
    )


CSV_REJECTS_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, reason, column_name, line_text FROM checked WHERE reason IS NOT NULL
"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header, inferred type and non-null count for every column of every CSV file."""
    return csv_inference.infer_columns(read_table(spark, data_dir, CSV_LINES))


CSV_INFER_TYPES_SQL = rf"""
WITH {SPLIT_LINES},
cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS cell
    FROM split_lines),
headers AS (SELECT file_name, width, column_no, coalesce(cell, '') AS header_text FROM cells WHERE line_no = 1),
filled AS (SELECT file_name, width, column_no, trim(cell, ' ') AS cell FROM cells WHERE line_no <> 1 AND cell <> '')
SELECT file_name, column_no, header_text,
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'integer'
         WHEN bool_and(regexp_full_match(cell, '{NUMBER_FORM}')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(cell) AS non_null_count
FROM headers LEFT JOIN filled USING (file_name, width, column_no)
GROUP BY file_name, column_no, header_text
"""


def read_workbooks(
    spark: SparkSession, data_dir: str, sheet: str = workbooks.DATA_SHEET
) -> DataFrame:
    """Read one sheet of every workbook as typed rows. Invalid files and unparseable rows are quarantined."""
    load = create_scratch_warehouse(spark, data_dir).begin()
    valid_df, _ = store_workbooks(
        load, table_path(data_dir, WORKBOOK_FILES), sheet, workbooks.WORKBOOK_ROWS
    )
    load.publish()
    return valid_df


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook can be loaded, with its column, row and invalid row counts."""
    return workbooks.build_ingestion_audit(
        workbooks.parse_workbooks(_workbook_files(spark, data_dir))
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each input file's headers to normalized column names, flagging unknown names and collisions."""
    return build_header_report(
        {
            "csv": csv_files.parse_header_fields(
                read_table(spark, data_dir, CSV_LINES)
            ),
            "workbook": workbooks.read_workbook_headers(
                _workbook_files(spark, data_dir)
            ),
        }
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate outages of the preferred sources, and summarize the source selected in each scenario."""
    missing_path = storage.unique_scratch_path(spark, "missing")
    outages = {
        "all_available": (),
        "star_missing": ("star",),
        "star_and_csv_missing": ("star", "csv"),
    }

    def summarize_scenario(scenario: str) -> DataFrame:
        star_dir, csv_dir = (
            missing_path if name in outages[scenario] else data_dir
            for name in ("star", "csv")
        )
        source_name, source_df = fallback.open_first_available(
            [
                fallback.star_source(read_star(spark, star_dir)),
                fallback.csv_source(
                    spark,
                    table_path(csv_dir, CSV_LINES),
                    csv_files.CsvLayout(by_header=False),
                ),
                fallback.workbook_source(spark, table_path(data_dir, WORKBOOK_FILES)),
            ]
        )
        return source_df.agg(
            F.lit(scenario).alias("scenario"),
            F.lit(source_name).alias("source_name"),
            F.count("*").alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )

    return union_all(map(summarize_scenario, outages))
