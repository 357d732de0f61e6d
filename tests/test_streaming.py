"""Check that streaming results are independent of arrival order, batch size and restarts."""

import os
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import odd_tables
from tests.building import add_parquet_file, make_feed_record, make_df, line
from tests.comparing import assert_matches_sql, rows_moved, values
from tillstar.operators.duplicates import keep_latest
from tillstar.queries import streams
from tillstar.schema import CUSTOMERS, FACT, FEED, PRODUCTS, Table, schema_of
from tillstar.sources.tables import read_star, table_path
from tillstar.streaming.intake import CsvIngestion, LineDeduplication
from tillstar.streaming.job import read_stream
from tillstar.streaming.merges import CustomerUpsert, FactMerge
from tillstar.streaming.tables import MergedTable
from tillstar.streaming.totals import ArrivalQuality, DailySales, LiveMeasures

REFERENCE_SQL = {
    CsvIngestion: streams.STREAM_CSV_INTAKE_SQL,
    LineDeduplication: streams.STREAM_DEDUP_LINES_SQL,
    CustomerUpsert: streams.STREAM_CUSTOMER_UPSERT_SQL,
    FactMerge: streams.STREAM_FACT_MERGE_SQL,
    DailySales: streams.STREAM_DAILY_SALES_SQL,
    ArrivalQuality: streams.STREAM_ARRIVAL_QUALITY_SQL,
    LiveMeasures: streams.STREAM_DASHBOARD_MEASURES_SQL,
}


def delete_checkpoint_commit(job_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = job_dir / "checkpoint" / "commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_out_of_order_stream_matches_batch_result_after_crash_and_restarts(
    spark, odd_dir, tmp_path, kind
):
    table, sql = kind.source, REFERENCE_SQL[kind]
    extra_args = {
        CustomerUpsert: [table_path(odd_dir, CUSTOMERS)],
        FactMerge: [table_path(odd_dir, FACT)],
        LiveMeasures: [read_star(spark, odd_dir)],
    }

    def create_job():
        job = kind(spark, str(tmp_path / "job"), *extra_args.get(kind, []))
        for attribute in vars(job).values():
            if isinstance(attribute, MergedTable):
                attribute.small_bytes = 0
        return job

    rows = Random(1).sample(
        odd_tables.tables()[table], k=len(odd_tables.tables()[table])
    )
    for batch_id, batch_rows in enumerate([rows[:-200], rows[-200:-50], rows[-50:]]):
        stream = read_stream(
            spark, add_parquet_file(tmp_path / "input", table, batch_rows), table
        )
        create_job().catch_up(stream)
        if batch_id == 1:
            delete_checkpoint_commit(tmp_path / "job", batch_id)
    assert_matches_sql(create_job().catch_up(stream), sql, odd_dir)


def test_restart_recovers_from_crash_between_table_writes(spark, odd_dir, tmp_path):
    def fail_merge(df, batch_id):
        raise OSError("power cut")

    stream = read_stream(spark, table_path(odd_dir, FEED), FEED)
    job = DailySales(spark, str(tmp_path))
    job.days.merge = fail_merge
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)
    assert_matches_sql(
        DailySales(spark, str(tmp_path)).catch_up(stream),
        streams.STREAM_DAILY_SALES_SQL,
        odd_dir,
    )


def stream_one_file_per_batch(spark, feed_dir, records):
    for row in records:
        add_parquet_file(feed_dir, FEED, [row])
    return read_stream(spark, str(feed_dir), FEED, batch_bytes=1)


def test_deduplication_keeps_late_lower_row_id_and_null_keys(spark, tmp_path):
    early = [
        make_feed_record(1, "2025-01-01", 9, order_id="O-1"),
        *(make_feed_record(n, "2025-01-01", n, sales=None) for n in (2, 2)),
    ]
    job = LineDeduplication(spark, str(tmp_path / "job"))
    stream = read_stream(spark, add_parquet_file(tmp_path / "feed", FEED, early), FEED)
    job.catch_up(stream)
    assert values(job.survivors.read(), "row_id") == [2, 9]

    late = [
        make_feed_record(3, "2025-06-01", 1),
        make_feed_record(4, "2025-06-01", 4, order_id="O-2", sales=None),
    ]
    add_parquet_file(tmp_path / "feed", FEED, late)
    assert values(
        job.catch_up(stream), "kept_row_id", "delivery_count", "dropped_count"
    ) == [(1, 2, 1)]
    assert values(job.survivors.read(), "row_id") == [1, 2, 4]


def test_rejected_record_is_not_merged_and_is_quarantined_once(spark, tmp_path):
    rejected = make_feed_record(2, "2025-01-02", 1, quantity=0)
    job = FactMerge(spark, str(tmp_path / "job"))
    fact_df = job.catch_up(
        stream_one_file_per_batch(
            spark,
            tmp_path / "feed",
            [rejected, make_feed_record(1, "2025-01-01", 1), rejected],
        )
    )
    assert values(fact_df, "row_id", "quantity") == [(1, 1)]
    assert values(job.quarantine.read(), "feed_id", "reason") == [(2, "range:quantity")]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    job = CustomerUpsert(spark, str(tmp_path / "job"))
    stream = stream_one_file_per_batch(
        spark, tmp_path / "feed", [make_feed_record(1, "2025-01-01", 1)]
    )
    job.catch_up(stream)
    add_parquet_file(
        tmp_path / "feed",
        FEED,
        [make_feed_record(2, "2020-01-01", 2, customer_id="C-2")],
    )
    os.utime(max((tmp_path / "feed").iterdir()), (1, 1))
    assert values(job.catch_up(stream), "customer_id") == ["C-1", "C-2"]


def test_running_job_moves_corrected_line_to_new_order_date(spark, tmp_path):
    feed_dir = add_parquet_file(
        tmp_path / "feed",
        FEED,
        [make_feed_record(1, "2025-01-01", 1, order_date="2024-12-31")],
    )
    job = DailySales(spark, str(tmp_path / "job"))
    query = job.start(read_stream(spark, feed_dir, FEED), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(job.result(), "total_sales") == [100]
        correction = make_feed_record(
            2, "2025-01-02", 1, order_date="2025-01-01", sales=70
        )
        add_parquet_file(tmp_path / "feed", FEED, [correction])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [(correction["order_date"], 1, 70, 10, 70)]


def test_stream_join_replicates_only_hot_rows_of_large_dimension(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    star = read_star(spark, odd_dir)
    stream = read_stream(
        spark,
        add_parquet_file(
            tmp_path / "lines", FACT, [line(1, **odd_tables.HOT_KEY_VALUES)]
        ),
        FACT,
    )
    joined_df = star.add_attributes(stream, ["category"])
    with rows_moved(spark) as metrics:
        writer = joined_df.writeStream.format("noop").option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    num_hot_product_replicas = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        metrics["shuffled"] == star.table(PRODUCTS).count() + num_hot_product_replicas
    )


def test_small_daily_sales_batch_avoids_full_table_scan(spark, tmp_path):
    def make_batch(row_ids, feed_id, sales):
        row = make_feed_record(feed_id, "2025-01-01", None, sales=sales)
        literals = {
            name: F.lit(value).cast(FEED.schema[name].dataType)
            for name, value in row.items()
        }
        return job.prepare(row_ids.withColumns(literals | {"row_id": F.col("id")}))

    job = DailySales(spark, str(tmp_path))
    num_stored = 400_000
    job.lines.small_bytes = 0
    job.store(make_batch(spark.range(num_stored), 1, sales=1), batch_id=0)
    upsert_ids = spark.range(7, num_stored, 100_000).union(
        spark.range(num_stored, num_stored + 500)
    )
    with rows_moved(spark) as metrics:
        job.store(make_batch(upsert_ids, 2, sales=3), batch_id=1)
    assert values(job.result(), "line_count", "total_sales") == [
        (num_stored + 500, num_stored + 4 * 2 + 500 * 3)
    ]
    assert metrics["read"] < num_stored / 10


VERSIONS = Table("versions", schema_of(["row_id", "quantity"]))


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    seed_path = add_parquet_file(
        tmp_path / "seed",
        VERSIONS,
        [line(row_id, quantity=0) for row_id in range(20_000)],
    )
    merge_fn = partial(keep_latest, key="row_id", version=["quantity"])
    table = MergedTable(
        spark,
        str(tmp_path),
        VERSIONS,
        merge_fn,
        "row_id",
        seed_path,
        small_bytes=0,
        keep_seconds=0,
    )
    for batch_id in range(6):
        batch_df = make_df(
            spark,
            [line(row_id, quantity=batch_id + 1) for row_id in (7, -batch_id - 1)],
            VERSIONS,
        )
        for _ in range(2):
            table.merge(batch_df, batch_id)
        assert values(table.rows_before(batch_id, batch_df), "row_id", "quantity") == [
            (7, batch_id)
        ]

    changed_rows = values(table.read().filter("quantity > 0"), "row_id", "quantity")
    assert changed_rows == [
        (-6, 6),
        (-5, 5),
        (-4, 4),
        (-3, 3),
        (-2, 2),
        (-1, 1),
        (7, 6),
    ]
    assert table.read().count() == 20_006
    assert spark.read.parquet(f"{table.path}/*").count() < 20
    assert spark.read.parquet(seed_path).count() == 20_000
