"""Read workbooks into the staging schema. Executors extract the cell text and Spark casts it to the column types."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DateType, IntegerType, StringType

from tillstar import storage
from tillstar.errors import SourceUnavailableError
from tillstar.functions.text import column_name
from tillstar.functions.values import parse_serial_date
from tillstar.operators.conforming import parse_staging_columns
from tillstar.schema import STAGING_COLUMNS, TYPES, WORKBOOK_FILES, Table, schema_of
from tillstar.sources.tables import is_table_path, read_path
from tillstar.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, open_sheet

DATA_SHEET = "Data"

_LINEAGE_TYPES = {"file_name": StringType(), "sheet_row": IntegerType()}
WORKBOOK_ROWS = Table("workbook_rows", schema_of(**_LINEAGE_TYPES, **TYPES))
WORKBOOK_QUARANTINE = Table(
    "rejected_workbook_rows",
    schema_of(**_LINEAGE_TYPES, reason=StringType(), column_name=StringType()),
)

_DATE_COLUMNS = [name for name in STAGING_COLUMNS if TYPES[name] == DateType()]
_ROWS_PER_BATCH = 10_000
_BYTES_PER_SPLIT = 128 * 2**20

# Each file yields one record with its `status` and `headers`. A valid file also yields one record per data row, with
# the staging column values in `texts`. `<date column>_day_zero` holds the date epoch when that cell is numeric.
_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "headers": pa.list_(pa.string()),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        **{f"{name}_day_zero": pa.date32() for name in _DATE_COLUMNS},
    }
)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks into a DataFrame of `file_name` and `content`.

    `path` is an .xlsx file, a directory of them, or a Parquet table of archived workbooks. Other files in a directory
    are included with empty content, so they are reported as unreadable instead of being silently skipped.
    """
    if is_table_path(path):
        archive_df = read_path(spark, path, WORKBOOK_FILES)
        # Parsing costs far more than shuffling the bytes, so repartition a small archive across all cores.
        parallelism = spark.sparkContext.defaultParallelism
        is_small = storage.size_in_bytes(spark, path) < parallelism * _BYTES_PER_SPLIT
        return (
            archive_df.repartition(parallelism, "file_name") if is_small else archive_df
        )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    non_xlsx_df = reader.load(storage.require_path(spark, path)).where(
        ~F.col("path").rlike(r"(?i)\.xlsx$")
    )
    xlsx_df = reader.option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    if xlsx_df.isEmpty() and not xlsx_df.inputFiles():
        raise SourceUnavailableError(f"{path} holds no workbooks")
    return (
        xlsx_df.select("path", "content")
        .union(non_xlsx_df.select("path", F.lit(b"")))
        .toDF(*WORKBOOK_FILES.columns)
    )


def _iter_sheet_records(
    content: bytes, sheet_name: str, headers_only: bool
) -> Iterator[dict]:
    sheet = open_sheet(content, sheet_name)
    if sheet is None:
        yield {"status": "no_data_sheet"}
        return
    first_rows = list(islice(sheet.rows, 1))
    headers = {
        position: text
        for row in first_rows
        if row.number == 1
        for position, text in row.texts.items()
        if text
    }
    positions = {column_name(text): position for position, text in headers.items()}
    status = "ok" if len(positions) == len(headers) else "header_clash"
    yield {
        "status": status,
        "headers": [
            headers.get(position) for position in range(max(headers, default=-1) + 1)
        ],
    }
    if headers_only or status != "ok":
        return

    staging_positions = [positions.get(name) for name in STAGING_COLUMNS]
    date_positions = {f"{name}_day_zero": positions.get(name) for name in _DATE_COLUMNS}
    for row in chain(first_rows, sheet.rows):
        if row.number > 1:
            epochs = {
                name: sheet.day_zero
                for name, position in date_positions.items()
                if position in row.numeric
            }
            yield {
                "sheet_row": row.number,
                "texts": list(map(row.texts.get, staging_positions)),
                **epochs,
            }


def _to_record_batches(file_name: str, records: Iterable[dict]) -> list[pa.RecordBatch]:
    file_records = ({**record, "file_name": file_name} for record in records)
    chunks = iter(lambda: list(islice(file_records, _ROWS_PER_BATCH)), [])
    return [pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA) for chunk in chunks]


def _extract_record_batches(
    files: Iterator[pa.RecordBatch], sheet: str, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            # Buffer each file's records, since corruption anywhere invalidates the whole file. The format
            # limits a sheet to about a million rows.
            try:
                record_batches = _to_record_batches(
                    file_name, _iter_sheet_records(content.as_py(), sheet, headers_only)
                )
            except CORRUPT_WORKBOOK_ERRORS:
                record_batches = _to_record_batches(
                    file_name, [{"status": "unreadable"}]
                )
            yield from record_batches


def _extract_records(files: DataFrame, sheet: str, headers_only: bool) -> DataFrame:
    extract_batches = partial(
        _extract_record_batches, sheet=sheet, headers_only=headers_only
    )
    return files.select("file_name", "content").mapInArrow(
        extract_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_workbook_headers(files: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Return the first-row `headers` of each workbook that contains `sheet`, with nulls for empty cells."""
    return (
        _extract_records(files, sheet, headers_only=True)
        .select("file_name", "headers")
        .dropna()
    )


def parse_workbooks(files: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Return one `status` row per workbook, plus one typed row per data row of each valid workbook.

    Columns are matched by header. Pass the result to `validate_rows`, `get_valid_rows` or `build_ingestion_audit`.
    """

    def get_cell_text(position: int, name: str) -> Column:
        text = F.col("texts")[position]
        if name not in _DATE_COLUMNS:
            return text
        epoch = F.col(f"{name}_day_zero")
        return F.coalesce(
            F.when(epoch.isNotNull(), parse_serial_date(text, epoch).cast("string")),
            text,
        )

    texts = F.array(
        *(
            get_cell_text(position, name)
            for position, name in enumerate(STAGING_COLUMNS)
        )
    )
    records_df = _extract_records(files, sheet, headers_only=False).withColumn(
        "texts", texts
    )
    return parse_staging_columns(
        records_df, keep=["file_name", "status", "headers", "sheet_row"]
    )


def validate_rows(parsed_df: DataFrame) -> DataFrame:
    """Return all data rows plus one row per invalid workbook (null `sheet_row`). Rejected rows have a `reason`."""
    status = F.col("status")
    reason = F.when(F.isnotnull("bad_column"), "bad_value").otherwise(status)
    return parsed_df.where(~status.eqNullSafe("ok")).withColumns(
        {"reason": reason, "column_name": F.col("bad_column")}
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows that parsed without errors, with their `file_name` and `sheet_row`."""
    return (
        validate_rows(parsed_df).where(F.isnull("reason")).select(WORKBOOK_ROWS.columns)
    )


def build_ingestion_audit(parsed_df: DataFrame) -> DataFrame:
    """Return each workbook's `status` and, when it is 'ok', its header, data row and bad row counts."""
    status = F.max("status")
    counts = {
        "column_count": F.max(F.array_size(F.array_compact("headers"))),
        "data_rows": F.count("sheet_row"),
        "bad_rows": F.count("bad_column"),
    }
    return parsed_df.groupBy("file_name").agg(
        status.alias("status"),
        *(F.when(status == "ok", count).alias(name) for name, count in counts.items()),
    )
