"""Read access to the stored star schema for reports, marts and models."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.tables import row_counts
from tillroll.schema import STAR_SCHEMAS
from tillroll.sources.lake import Lake


class Star:
    """The six star schema tables in a lake, with common fact-to-dimension lookups.

    Facts have no primary key and may have orphaned foreign keys. Stores, suppliers and dates have
    unique ids, but one customer or product id may have several rows.
    """

    def __init__(self, lake: Lake):
        self.lake = lake

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(Lake(spark, folder))

    @cached_property
    def facts(self) -> DataFrame:
        return self.lake.read("fact_sales")

    @cached_property
    def customers(self) -> DataFrame:
        return self.lake.read("dim_customer")

    @cached_property
    def products(self) -> DataFrame:
        return self.lake.read("dim_product")

    @cached_property
    def stores(self) -> DataFrame:
        return self.lake.read("dim_store")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.lake.read("dim_supplier")

    @cached_property
    def dates(self) -> DataFrame:
        return self.lake.read("dim_date")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.lake.read(name) for name in STAR_SCHEMAS}

    def row_counts(self) -> dict[str, int]:
        return dict(row_counts(self.tables()).collect())

    def facts_with(self, *lookups: Lookup, having: Sequence[str] = ()) -> DataFrame:
        """Drop facts with a null in any ``having`` column and join the rest to the lookups.

        Many facts can be identical, so hot keys are salted by row position in the scan,
        which is stable when a task rereads its files.
        """
        facts = self.facts.dropna(subset=list(having)) if having else self.facts
        return join_lookups(facts, lookups, spread_by=monotonically_increasing_id())

    def day(self) -> Lookup:
        """Return a lookup that adds ``full_date`` and drops facts without one."""
        dates = self.dates.select("date_id", "full_date").filter(
            "full_date IS NOT NULL"
        )
        return Lookup(dates, ["date_id"], "inner")

    def category(self) -> Lookup:
        """Return a lookup that adds each product's minimum ``product_category``, or null."""
        min_category = F.min("product_category").alias("product_category")
        return Lookup(
            self.products.groupBy("product_id").agg(min_category), ["product_id"]
        )

    def country(self, how: str = "inner") -> Lookup:
        """Return a ``store_country`` lookup that drops unmatched facts unless ``how`` is left."""
        return Lookup(
            self.stores.select("store_id", "store_country"), ["store_id"], how
        )
