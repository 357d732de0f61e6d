"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import inspect
import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `directory`."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_to_pandas(sql: str, directory: str | Path) -> pd.DataFrame:
    """Run `sql` in DuckDB on the tables in `directory`. Decimal amounts are returned as floats."""
    with connect_duckdb(directory) as connection:
        return connection.sql(sql).df()


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_same, actual_row, expected_row))
        ), (actual_row, expected_row)


def assert_df_rows_equal(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that `df` contains exactly the expected rows, comparing only the columns in `df`."""
    columns = df.columns
    assert_same_rows(
        df.collect(), ([row[name] for name in columns] for row in expected)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().rsplit("== Initial Plan ==", 1)[0]


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count input ('read') and shuffle write ('shuffled') records for the block's jobs. Counts are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL from the query's module, or None if the query has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df: DataFrame, sql: str, directory: str | Path) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on the tables in `directory`."""
    with connect_duckdb(directory) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected.columns,
            expected_types,
        )
        assert_same_rows(df.collect(), expected.fetchall())
