"""Report definitions: the query, sort order and published layout of each report."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, count_distinct, expr

from tillroll.functions.measures import money_sum, safe_divide
from tillroll.functions.ordering import sort_key
from tillroll.plans.reports.totals import (
    Totals,
    build_rollup_aggs,
    per_category,
    per_customer,
    per_month,
    per_product,
    per_rating_step,
    per_store,
    per_supplier,
)
from tillroll.plans.star.stored import Star
from tillroll.sinks.target import REPORT_ORDER, Edition, Layout
from tillroll.workspace import run_concurrently

MEAN_REVENUE = "try_divide(double(revenue), priced_sales)"
_MEAN_UNIT_PRICE = "try_divide(unit_price_sum, unit_price_count)"
_PRODUCT_COLUMNS = ("product_id", "product_name", "product_category")
_PRODUCT_SCHEMA = "product_id bigint, product_name string, product_category string"
_TOP_SUPPLIERS_LIMIT = 5


class Report(NamedTuple):
    """A report definition. ``order`` lists ``sort_key`` terms that define a total ordering."""

    figures: Callable[[Totals], DataFrame]
    layout: Layout
    order: Sequence[str]
    limit: int | None

    def ordered_rows(self, totals: Totals) -> DataFrame:
        """Return the report rows with a sort key computed from the exact values before casting."""
        cast_cols = map(expr, self.layout.casts)
        df = self.figures(totals).select(
            *cast_cols, sort_key(*self.order).alias(REPORT_ORDER)
        )
        return df.orderBy(REPORT_ORDER).limit(self.limit) if self.limit else df

    def of(self, star: Star) -> DataFrame:
        return self.ordered_rows(Totals(star)).drop(REPORT_ORDER)


def report(
    label: str,
    schema: str,
    order: Sequence[str],
    limit: int | None = None,
    key_size: int = 1,
) -> Callable[[Callable[[Totals], DataFrame]], Report]:
    """Return a decorator that wraps a query function in a ``Report`` of the same name."""
    return lambda query_fn: Report(
        query_fn, Layout(query_fn.__name__, schema, label, key_size), order, limit
    )


def add_sales_metrics(agg_df: DataFrame) -> DataFrame:
    """Add sales count, total and average revenue, and total quantity from the base measures."""
    return agg_df.selectExpr(
        "*",
        "sales AS sales_count",
        "revenue AS total_revenue",
        f"{MEAN_REVENUE} AS avg_revenue",
        "quantity AS total_quantity",
    )


@report(
    "TopProduct",
    f"{_PRODUCT_SCHEMA}, total_quantity bigint, total_revenue double",
    order=("-total_quantity", *_PRODUCT_COLUMNS),
    limit=10,
)
def top_products(totals: Totals) -> DataFrame:
    return totals.get(per_product).selectExpr(
        *_PRODUCT_COLUMNS,
        "quantity * copies AS total_quantity",
        "revenue * copies AS total_revenue",
    )


@report(
    "PopularProduct",
    f"{_PRODUCT_SCHEMA}, total_sold bigint, total_revenue double",
    order=("-total_sold", *_PRODUCT_COLUMNS),
    limit=20,
)
def popular_products(totals: Totals) -> DataFrame:
    return top_products.figures(totals).withColumnRenamed(
        "total_quantity", "total_sold"
    )


@report(
    "ProductRating",
    f"{_PRODUCT_SCHEMA}, avg_rating double, max_reviews int",
    order=("-avg_rating", *_PRODUCT_COLUMNS),
    limit=20,
)
def product_ratings(totals: Totals) -> DataFrame:
    return totals.get(per_product).filter("avg_rating IS NOT NULL")


lowest_rated = product_ratings._replace(order=("avg_rating", *_PRODUCT_COLUMNS))


@report(
    "TopReview",
    f"{_PRODUCT_SCHEMA}, reviews_count int, avg_rating double, total_revenue double",
    order=("-reviews_count", *_PRODUCT_COLUMNS),
    limit=20,
)
def top_reviews(totals: Totals) -> DataFrame:
    reviewed_df = totals.get(per_product).filter("reviewed_copies > 0")
    return reviewed_df.selectExpr(
        "*",
        "max_reviews AS reviews_count",
        "revenue * reviewed_copies AS total_revenue",
    )


@report(
    "Category",
    "product_category string, total_revenue double, total_quantity bigint, sales_count bigint",
    order=("-total_revenue", "product_category"),
)
def revenue_by_category(totals: Totals) -> DataFrame:
    return totals.get(per_category)


@report(
    "TopCustomer",
    "customer_id bigint, customer_name string, customer_country string, total_spent double, "
    "orders_count bigint, avg_order_value double",
    order=(
        "-total_spent",
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
    ),
    limit=10,
)
def top_customers(totals: Totals) -> DataFrame:
    return totals.get(per_customer).selectExpr(
        "*",
        "concat(customer_first_name, ' ', customer_last_name) AS customer_name",
        "revenue AS total_spent",
        "sales AS orders_count",
        f"{MEAN_REVENUE} AS avg_order_value",
    )


@report(
    "Country",
    "customer_country string, customers_count bigint, total_revenue double, "
    "avg_revenue_per_customer double",
    order=("-customers_count", "customer_country"),
)
def customers_by_country(totals: Totals) -> DataFrame:
    return (
        totals.get(per_customer)
        .groupBy("customer_country")
        .agg(
            *build_rollup_aggs(), count_distinct("customer_id").alias("customers_count")
        )
        .selectExpr(
            "*",
            "revenue AS total_revenue",
            f"{MEAN_REVENUE} AS avg_revenue_per_customer",
        )
    )


@report(
    "MonthTrend",
    "year int, month int, sales_count bigint, total_revenue double, avg_revenue double, "
    "total_quantity bigint",
    order=("year", "month"),
    key_size=2,
)
def monthly_trends(totals: Totals) -> DataFrame:
    return add_sales_metrics(totals.get(per_month))


@report(
    "YearlyRevenue",
    "year int, total_sales bigint, total_revenue double, avg_order_value double, "
    "total_quantity bigint",
    order=("year",),
)
def yearly_revenue(totals: Totals) -> DataFrame:
    yearly_df = totals.get(per_month).groupBy("year").agg(*build_rollup_aggs())
    return add_sales_metrics(yearly_df).withColumnsRenamed(
        {"sales_count": "total_sales", "avg_revenue": "avg_order_value"}
    )


@report(
    "TopStore",
    "store_id bigint, store_name string, store_city string, store_country string, "
    "total_revenue double, sales_count bigint, avg_revenue double",
    order=("-total_revenue", "store_id"),
    limit=5,
)
def top_stores(totals: Totals) -> DataFrame:
    return add_sales_metrics(totals.get(per_store))


@report(
    "StoreLocation",
    "store_country string, store_city string, store_count bigint, total_revenue double, "
    "total_sales bigint",
    order=("-total_revenue", "store_country", "store_city"),
    key_size=2,
)
def stores_by_location(totals: Totals) -> DataFrame:
    return (
        totals.get(per_store)
        .groupBy("store_country", "store_city")
        .agg(*build_rollup_aggs(), count("*").alias("store_count"))
        .withColumnsRenamed({"revenue": "total_revenue", "sales": "total_sales"})
    )


@report(
    "TopSupplier",
    "supplier_id bigint, supplier_name string, supplier_country string, supplier_city string, "
    "total_revenue double, total_sales bigint, avg_product_price double",
    order=("-total_revenue", "supplier_id"),
    limit=_TOP_SUPPLIERS_LIMIT,
)
def top_suppliers(totals: Totals) -> DataFrame:
    """Compute metrics for the top suppliers only, as a distinct count shuffles transaction IDs."""
    ranked_df = totals.get(per_supplier).orderBy(sort_key("-revenue", "supplier_id"))
    top_ids_df = ranked_df.limit(_TOP_SUPPLIERS_LIMIT).select("supplier_id")
    metrics_df = (
        totals.star.facts.join(broadcast(top_ids_df), "supplier_id")
        .groupBy("supplier_id")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            count_distinct("transaction_id").alias("total_sales"),
            avg(safe_divide("revenue", "quantity")).alias("avg_product_price"),
        )
    )
    return totals.star.suppliers.join(broadcast(metrics_df), "supplier_id")


@report(
    "SupplierCountry",
    "supplier_country string, supplier_count bigint, total_revenue double, avg_price double",
    order=("-total_revenue", "supplier_country"),
)
def suppliers_by_country(totals: Totals) -> DataFrame:
    return (
        totals.get(per_supplier)
        .groupBy("supplier_country")
        .agg(
            *build_rollup_aggs("unit_price_sum", "unit_price_count"),
            count("*").alias("supplier_count"),
        )
        .selectExpr("*", "revenue AS total_revenue", f"{_MEAN_UNIT_PRICE} AS avg_price")
    )


@report(
    "RatingSales",
    "rating_group double, sales_count bigint, total_revenue double, avg_revenue double, "
    "total_quantity bigint",
    order=("rating_group",),
)
def rating_sales_corr(totals: Totals) -> DataFrame:
    return add_sales_metrics(totals.get(per_rating_step))


PUBLISHED_REPORTS = (
    top_products,
    popular_products,
    product_ratings,
    top_reviews,
    revenue_by_category,
    top_customers,
    customers_by_country,
    monthly_trends,
    yearly_revenue,
    top_stores,
    stores_by_location,
    top_suppliers,
    suppliers_by_country,
    rating_sales_corr,
)


def compute_published_reports(star: Star) -> list[Edition]:
    """Compute all fourteen reports once so they can be published to any number of targets."""
    totals = Totals.shared(star)

    def compute_report(report_def: Report) -> Edition:
        return Edition.of(report_def.layout, report_def.ordered_rows(totals))

    steps = {
        report_def.layout.name: partial(compute_report, report_def)
        for report_def in PUBLISHED_REPORTS
    }
    return list(run_concurrently(star.lake.spark, steps).values())
