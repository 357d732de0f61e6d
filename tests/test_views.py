"""Check that registered SQL views reflect the current contents of the star schema."""

from tests.building import (
    SAMPLE_LINES,
    add_parquet_file,
    make_df,
    line,
    build_star_rows,
    write_tables,
)
from tests.comparing import values
from tillstar.plans import loads
from tillstar.schema import FACT
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.tables import read_star

JOIN_SQL = "SELECT row_id FROM fact_sales JOIN dim_customers USING (customer_id)"


def test_views_reflect_loads_to_their_own_warehouse_only(spark, warehouse, tmp_path):
    loads.refresh_star(warehouse, make_df(spark, [line(1)])).register_views()
    assert values(spark.sql(JOIN_SQL), "row_id") == [1]
    loads.refresh_star(
        warehouse, make_df(spark, [line(2), line(3, customer_id="C-new")])
    )
    Warehouse(spark, str(tmp_path / "other")).replace(FACT, make_df(spark, [line(9)]))
    assert values(spark.sql(JOIN_SQL), "row_id") == [2, 3]


def test_star_sql_reads_data_published_by_another_session(spark, warehouse, odd_dir):
    warehouse.adopt(odd_dir)
    star = warehouse.star()
    other_session = spark.newSession()
    assert star.sql("SELECT * FROM fact_sales").count() > 1
    Warehouse(other_session, warehouse.root).replace(
        FACT, make_df(other_session, [line(5)])
    )
    assert values(star.sql("SELECT * FROM fact_sales"), "row_id") == [5]


def test_directory_views_include_files_added_after_registration(spark, tmp_path):
    data_dir = tmp_path / "it's `odd`"
    read_star(
        spark, write_tables(data_dir, build_star_rows(SAMPLE_LINES))
    ).register_views()
    assert spark.table(FACT.name).dtypes == make_df(spark, [], FACT).dtypes
    add_parquet_file(data_dir / "fact_sales.parquet", FACT, [line(8)])
    assert values(spark.sql(JOIN_SQL), "row_id") == [1, 3, 4, 5, 6, 7, 8]


def test_warehouse_load_does_not_replace_slice_views(spark, warehouse, shop, odd_dir):
    warehouse.adopt(odd_dir)
    warehouse.register_views()
    shop.slice({"segment": "Trade"}).register_views()
    warehouse.replace(FACT, make_df(spark, [line(1)]))
    assert values(spark.sql(JOIN_SQL), "row_id") == [4, 6]
