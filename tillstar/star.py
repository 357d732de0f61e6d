"""The star schema: a fact table of order lines and its three dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.operators.skew import HotKeyCache, fits_broadcast, lookup_join
from tillstar.schema import DIMENSION_OF, FACT, LINE_COLUMNS, STAR_TABLES, Table
from tillstar.sinks import views

# Maps each column name to an allowed value or a list of allowed values.
Filters = Mapping[str, object]


class Star:
    """The four tables of the star schema, each loaded lazily on first use.

    Spark does not eliminate an inner join whose columns are unused, so each method joins only the dimensions it
    needs. The customer and product dimensions grow over time, so a dimension is broadcast only while it is below
    the session's broadcast threshold. Larger dimensions use a shuffle join with hot keys salted.

    For a persisted star, `register_live` registers views over its storage location and returns the session.
    """

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        origin: Star | None = None,
        register_live: Callable[[], SparkSession] | None = None,
    ):
        self.table = cache(load_table)
        # The persisted star this one was derived from, where hot key detection is cheap.
        self._origin = origin or self
        self._register_live = register_live

    @classmethod
    def of(
        cls,
        fact_df: DataFrame,
        customers_df: DataFrame,
        locations_df: DataFrame,
        products_df: DataFrame,
    ) -> Star:
        return cls(
            dict(
                zip(STAR_TABLES, (fact_df, customers_df, locations_df, products_df))
            ).__getitem__
        )

    @classmethod
    def flat(cls, lines_df: DataFrame) -> Star:
        """Wrap denormalized order lines as a star that needs no joins."""
        return cls({FACT: lines_df}.__getitem__)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def with_fact(self, fact_df: DataFrame) -> Star:
        """Return a star with the same dimensions and `fact_df` as its fact table."""
        return Star(
            lambda table: fact_df if table is FACT else self.table(table), self._origin
        )

    def add_attributes(
        self, df: DataFrame, columns: Iterable[str], how: str = "inner"
    ) -> DataFrame:
        """Join dimensions to add any `columns` missing from `df`. An inner join drops null and unmatched keys."""
        for dimension, attributes in missing_attributes(df, columns).items():
            df = self._join(
                df,
                self.table(dimension).select(dimension.key, *attributes),
                dimension.key,
                how,
            )
        return df

    def lines(self, *columns: str, how: str = "inner") -> DataFrame:
        """Return order lines with the given fact and dimension columns (all 21 by default)."""
        columns = columns or LINE_COLUMNS
        missing = missing_attributes(self.fact, columns)
        shuffle_dimensions = [
            dimension
            for dimension in missing
            if not fits_broadcast(self.table(dimension))
        ]
        if shuffle_dimensions and FACT.key in self.fact.columns:
            self._origin._hot_keys.find(
                [(dimension.key,) for dimension in shuffle_dimensions]
            )
        # Join broadcast dimensions last so their attributes are not carried through the shuffle joins.
        dimensions = sorted(
            missing, key=lambda dimension: dimension not in shuffle_dimensions
        )
        attributes = [name for dimension in dimensions for name in missing[dimension]]
        return self.add_attributes(self.fact, attributes, how).select(*columns)

    def slice(self, filters: Filters) -> Star:
        """Return a star with only the fact rows that match every filter. Dimension tables are unchanged."""

        def apply_filter(df: DataFrame, column: str) -> DataFrame:
            allowed = filters[column]
            return df.filter(
                F.col(column).isin(
                    list(allowed) if isinstance(allowed, tuple) else allowed
                )
            )

        fact_df = reduce(
            apply_filter,
            [name for name in filters if name in self.fact.columns],
            self.fact,
        )
        for dimension, attributes in missing_attributes(fact_df, filters).items():
            fact_df = self._join(
                fact_df,
                reduce(apply_filter, attributes, self.table(dimension)),
                dimension.key,
                "left_semi",
            )
        return self.with_fact(fact_df.select(self.fact.columns))

    def register_views(self) -> SparkSession:
        """Register the four tables as SQL views and return their session. No data is copied.

        Views of a persisted star are live: they reflect later warehouse loads or files added to its directory.
        """
        if self._register_live:
            return self._register_live()
        views.show(
            self.fact.sparkSession, {table: self.table(table) for table in STAR_TABLES}
        )
        return self.fact.sparkSession

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the current fact_sales, dim_customers, dim_locations and dim_products."""
        return self.register_views().sql(query)

    @cached_property
    def _hot_keys(self) -> HotKeyCache:
        return HotKeyCache(self.fact)

    def _join(
        self, df: DataFrame, dimension_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        if FACT.key not in df.columns:
            # The rows are already aggregated, so the join key is not skewed.
            return df.join(dimension_df, key, how)
        return lookup_join(
            df,
            dimension_df,
            [key],
            how,
            probed=self._origin._hot_keys,
            unique_column=FACT.key,
        )


def missing_attributes(df: DataFrame, columns: Iterable[str]) -> dict[Table, list[str]]:
    """Return the `columns` missing from `df`, grouped by the dimension that provides them."""
    existing_columns = set(df.columns)
    missing: dict[Table, list[str]] = {}
    for name in columns:
        if name in existing_columns:
            continue
        if name not in DIMENSION_OF:
            raise InvalidRequestError(f"the star has no column '{name}'")
        missing.setdefault(DIMENSION_OF[name], []).append(name)
    return missing
