"""Scratch warehouses for queries that write tables."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tillstar import storage
from tillstar.schema import Table
from tillstar.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table, catalog: bool = False
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, initialized with `seed_tables` from `data_dir`."""
    database = storage.unique_name("tillstar") if catalog else None
    warehouse = Warehouse(
        spark, storage.unique_scratch_path(spark, "warehouse"), database
    )
    log.info("working in the warehouse at %s", warehouse.root)
    if seed_tables:
        warehouse.adopt(data_dir, seed_tables)
    return warehouse
