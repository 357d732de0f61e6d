"""A versioned folder of tables that each load updates atomically.

    <root>/loads/<version>-<load id>/<table>/     the tables written by one load
    <root>/published/<version>-<load id>.json     manifest of all table locations as of that load

Published files are immutable, and readers use the manifest with the highest version. A failed or in-progress load is
therefore invisible to readers, and a load rerun with the same id skips the tables it already wrote.
Loads of the same warehouse run sequentially.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar import storage
from tillstar.errors import (
    InvalidRequestError,
    LoadFailedError,
    LoadPausedError,
    SourceUnavailableError,
    TillstarError,
)
from tillstar.operators.frames import conform_to_table
from tillstar.schema import STAR_TABLES, Table
from tillstar.session import run_in_parallel
from tillstar.sinks import views
from tillstar.sinks.catalog import create_database, declare_table
from tillstar.sinks.layouts import TABLE_COLUMN, HashPartition, TableSplit, write_table
from tillstar.sources.tables import read_path, table_path
from tillstar.star import Star

log = logging.getLogger(__name__)

_LOAD_ID_PATTERN = r"[\w.-]+"
_PUBLISHED_NAME_PATTERN = re.compile(rf"(\d+)-({_LOAD_ID_PATTERN})\.json")


class Warehouse:
    """The tables stored under `root`. If `database` is set, they are also registered as typed catalog tables."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.database = database

    def history(self) -> dict[str, int]:
        """Return the version of each published load, keyed by load id, oldest first."""
        matches = map(
            _PUBLISHED_NAME_PATTERN.fullmatch,
            storage.list_names(self.spark, f"{self.root}/published"),
        )
        return {match[2]: int(match[1]) for match in matches if match}

    def locations(self) -> dict[str, str]:
        """Return the current path of each table, keyed by table name."""
        history = self.history()
        if not history:
            return {}
        load_id, version = history.popitem()
        manifest = json.loads(
            storage.read_text(self.spark, self.listing_path(version, load_id))
        )
        return {
            name: path if ":/" in path else f"{self.root}/{path}"
            for name, path in manifest.items()
        }

    def listing_path(self, version: int, load_id: str) -> str:
        return f"{self.root}/published/{version:08}-{load_id}.json"

    def location(self, table: Table) -> str:
        return self._find(table, self.locations())

    def table(self, table: Table) -> DataFrame:
        return read_path(self.spark, self.location(table), table)

    def star(self, locations: dict[str, str] | None = None) -> Star:
        """Return a snapshot of the current star schema, or the one at `locations`. Later loads affect only its SQL views."""
        locations = locations or self.locations()

        def read_table(table: Table) -> DataFrame:
            return read_path(self.spark, self._find(table, locations), table)

        return Star(read_table, register_live=self.register_views)

    def register_views(self) -> SparkSession:
        """Register the current star schema tables as SQL views. Each load published by this session refreshes them."""
        star = self.star()
        views.show(
            self.spark, {table: star.table(table) for table in STAR_TABLES}, self.root
        )
        return self.spark

    def _find(self, table: Table, locations: dict[str, str]) -> str:
        if table.name not in locations:
            raise SourceUnavailableError(
                f"the warehouse at {self.root} has no table {table.name}"
            )
        return locations[table.name]

    def begin(
        self, load_id: str | None = None, stop_after: str | None = None
    ) -> WarehouseLoad:
        """Start a load, or resume the one with `load_id`. The load pauses after the step named `stop_after`."""
        return WarehouseLoad(self, load_id or storage.unique_name("load"), stop_after)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace one table's rows, keeping its declared schema, and return the stored table."""
        return self.replace_all({table: rows})[table]

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Replace several tables atomically and return the stored tables."""
        load = self.begin()
        stored_dfs = load.store_all(list(dfs_by_table), dfs_by_table.__getitem__)
        load.publish()
        return stored_dfs

    def adopt(self, folder: str, tables: Iterable[Table] = STAR_TABLES) -> None:
        """Publish existing Parquet tables in place. Their files are never copied or modified."""
        load = self.begin()
        for table in tables:
            load.include(
                table, storage.qualify_path(self.spark, table_path(folder, table))
            )
        load.publish()


class WarehouseLoad:
    """A single warehouse update: tables are written in named steps and then published atomically."""

    def __init__(self, warehouse: Warehouse, load_id: str, stop_after: str | None):
        if not re.fullmatch(_LOAD_ID_PATTERN, load_id):
            raise InvalidRequestError(
                f"a load id takes letters, digits, '_', '.' and '-', unlike '{load_id}'"
            )
        history = warehouse.history()
        self.warehouse = warehouse
        self.load_id = load_id
        self._stop_after = stop_after
        self._is_published = load_id in history
        # The folder name includes the version, so if another load publishes first, a rerun restarts on the newer tables.
        self._number = history.get(load_id) or max(history.values(), default=0) + 1
        self.folder = f"{warehouse.root}/loads/{self._number:08}-{load_id}"
        self._paths: dict[Table, str] = {}

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Run a named load step, wrapping unexpected errors in a `LoadFailedError` that names the step."""
        log.info("load '%s': %s", self.load_id, name)
        try:
            yield
        except TillstarError:
            log.error("load '%s' ended in step '%s'", self.load_id, name)
            raise
        except Exception as error:
            raise LoadFailedError(self.load_id, name, error) from error
        if name == self._stop_after and not self._is_published:
            raise LoadPausedError(self.load_id, name)

    def store(
        self,
        table: Table,
        rows: Callable[[], DataFrame],
        sample: HashPartition | None = None,
    ) -> DataFrame:
        """Write a table with its declared schema and layout, unless already written, and return the stored copy."""
        path = self._write_once(
            table.name,
            lambda path: write_table(
                table, conform_to_table(rows(), table), path, sample
            ),
        )
        return self.include(table, path)

    def store_split(
        self, split: TableSplit, rows: Callable[[], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Store both tables of `split` in one pass over `rows`, and return its `kept` and `set_aside` rows."""
        folder = self._write_once(
            split.kept.name, lambda path: split.write(rows(), path)
        )

        def include_partition(table: Table) -> DataFrame:
            path = f"{folder}/{TABLE_COLUMN}={table.name}"
            # Spark does not create a folder for an empty partition.
            storage.make_folder(self.warehouse.spark, path)
            return self.include(table, path)

        return include_partition(split.kept), include_partition(split.set_aside)

    def store_all(
        self, tables: Sequence[Table], build_df: Callable[[Table], DataFrame]
    ) -> dict[Table, DataFrame]:
        """Run `store` for several tables concurrently."""
        stored_dfs = run_in_parallel(
            self.warehouse.spark,
            lambda table: self.store(table, partial(build_df, table)),
            tables,
        )
        return dict(zip(tables, stored_dfs))

    def location(self, table: Table) -> str:
        """Return the path where this load stored `table`."""
        return self._paths[table]

    def leave_out(self, *tables: Table) -> None:
        """Exclude intermediate tables, needed only by later steps of this load, from publishing."""
        for table in tables:
            del self._paths[table]

    def include(self, table: Table, path: str) -> DataFrame:
        """Mark the table at `path` to be published with this load, and return its rows."""
        self._paths[table] = path
        df = read_path(self.warehouse.spark, path, table)
        if log.isEnabledFor(logging.INFO):
            log.info("load '%s': %s has %d rows", self.load_id, table.name, df.count())
        return df

    def publish(self) -> None:
        """Atomically make this load's tables current. All other tables are unchanged."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        locations = warehouse.locations()
        if not self._is_published:
            if self.is_overtaken():
                raise TillstarError(
                    f"another load was published while '{self.load_id}' ran; run it again"
                )
            locations |= {table.name: path for table, path in self._paths.items()}
            # Paths inside the warehouse are stored relative to its root, so that it can be moved or copied.
            manifest = {
                name: path.removeprefix(f"{warehouse.root}/")
                for name, path in locations.items()
            }
            storage.create_text(
                spark,
                warehouse.listing_path(self._number, self.load_id),
                json.dumps(manifest),
            )
            self._is_published = True
        if warehouse.database:
            create_database(spark, warehouse.database, warehouse.root)
            current_entries = [
                (table, path)
                for table, path in self._paths.items()
                if locations[table.name] == path
            ]
            run_in_parallel(
                spark,
                lambda entry: declare_table(spark, warehouse.database, *entry),
                current_entries,
            )
        if views.are_registered_for(spark, warehouse.root):
            warehouse.register_views()

    def is_overtaken(self) -> bool:
        """Whether another load was published after this one began."""
        history = self.warehouse.history()
        return any(
            version >= self._number
            for load_id, version in history.items()
            if load_id != self.load_id
        )

    def _write_once(self, name: str, write: Callable[[str], None]) -> str:
        """Write output `name`, unless a previous run of this load completed it, and return its path."""
        spark = self.warehouse.spark
        folder = f"{self.folder}/{name}"
        path = storage.current_version_path(spark, folder)
        if path is None:
            if self._is_published:
                raise TillstarError(
                    f"load '{self.load_id}' was published without {name}; use a new id"
                )
            path = storage.next_version_path(spark, folder)
            write(path)
        return path
