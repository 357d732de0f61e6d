"""Order line column definitions and the table schemas built from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 4)
MONEY_TOTAL = DecimalType(22, 4)


@dataclass(frozen=True)
class Field:
    """An order line column. `width` is its maximum length in the star schema, in characters."""

    name: str
    data_type: DataType
    header: str
    width: int | None = None


# Extract columns in file order, with their report headers and maximum string lengths.
FIELDS = (
    Field("row_id", LongType(), "Row ID"),
    Field("order_id", StringType(), "Order ID", 50),
    Field("year", IntegerType(), "Year"),
    Field("order_date", DateType(), "Order Date"),
    Field("ship_date", DateType(), "Ship Date"),
    Field("ship_mode", StringType(), "Ship Mode", 50),
    Field("customer_id", StringType(), "Customer ID", 50),
    Field("customer_name", StringType(), "Customer Name", 150),
    Field("segment", StringType(), "Segment", 50),
    Field("country", StringType(), "Country", 100),
    Field("city", StringType(), "City", 100),
    Field("state", StringType(), "State", 100),
    Field("postal_code", LongType(), "Postal Code"),
    Field("region", StringType(), "Region", 50),
    Field("product_id", StringType(), "Product ID", 50),
    Field("category", StringType(), "Category", 100),
    Field("sub_category", StringType(), "Sub-Category", 100),
    Field("product_name", StringType(), "Product Name", 255),
    Field("sales", MONEY, "Sales"),
    Field("quantity", IntegerType(), "Quantity"),
    Field("discount", DecimalType(5, 2), "Discount"),
    Field("profit", MONEY, "Profit"),
)

TYPES = {field.name: field.data_type for field in FIELDS}
HEADERS = {field.name: field.header for field in FIELDS}
WIDTHS = {field.name: field.width for field in FIELDS if field.width}

STAGING_COLUMNS = tuple(TYPES)
# The manually entered year is unreliable, so it is excluded from the star schema.
LINE_COLUMNS = tuple(name for name in STAGING_COLUMNS if name != "year")
# Deduplication key: rows that match on these columns are duplicate entries of the same sale.
SALE_KEY = ("order_id", "customer_id", "product_id", "sales")


def schema_of(columns: Iterable[str] = (), **extra_columns: DataType) -> StructType:
    """Build a schema from the named order line columns, followed by `extra_columns`."""
    column_types = {**{name: TYPES[name] for name in columns}, **extra_columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and primary key."""

    name: str
    schema: StructType
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.columns if name != self.key]


STAGING = Table("staging_sales", schema_of(STAGING_COLUMNS), key="row_id")

CUSTOMERS = Table(
    "dim_customers",
    schema_of(["customer_id", "customer_name", "segment"]),
    key="customer_id",
)
LOCATIONS = Table(
    "dim_locations",
    schema_of(["postal_code", "city", "state", "country", "region"]),
    key="postal_code",
)
PRODUCTS = Table(
    "dim_products",
    schema_of(["product_id", "product_name", "category", "sub_category"]),
    key="product_id",
)
DIMENSIONS = (CUSTOMERS, LOCATIONS, PRODUCTS)

DIMENSION_OF = {
    name: dimension for dimension in DIMENSIONS for name in dimension.attributes
}
FACT = Table(
    "fact_sales",
    schema_of(name for name in LINE_COLUMNS if name not in DIMENSION_OF),
    key="row_id",
)
STAR_TABLES = (FACT, *DIMENSIONS)

# Archived raw inputs: streaming feed records, lines of CSV exports and binary workbook files.
FEED = Table(
    "staging_feed",
    schema_of(STAGING_COLUMNS, feed_id=LongType(), landed_at=TimestampNTZType()),
)
CSV_LINES = Table(
    "csv_lines",
    schema_of(file_name=StringType(), line_no=LongType(), line_text=StringType()),
)
WORKBOOK_FILES = Table(
    "workbook_files", schema_of(file_name=StringType(), content=BinaryType())
)
