"""The warehouse's eight tables, each derived from the all-text raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.functions.measures import total
from tillroll.functions.parsing import declared
from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.many_to_many import join_many_to_many
from tillroll.operators.ordered import add_row_numbers
from tillroll.operators.picking import first_per_key
from tillroll.operators.tables import ForeignKey
from tillroll.schema import SALE_COLUMNS_BY_NAME, STORE_COLUMNS, SUPPLIER_COLUMNS

# The columns that each table takes from the sale record, in table order.
CUSTOMER_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "pet_category",
)
SELLER_COLUMNS = (
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
)
PRODUCT_COLUMNS = (
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "pet_category",
    "product_release_date",
    "product_expiry_date",
)
SALE_COLUMNS = (
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
)

PRIMARY_KEYS = {
    "customer": ("customer_id",),
    "seller": ("seller_id",),
    "product": ("product_id",),
    "store": ("store_id",),
    "supplier": ("supplier_id",),
    "sale": ("sale_id",),
    "seller_store": ("seller_id", "store_id"),
    "supplier_store": ("supplier_id", "store_id"),
}
_NON_KEY_COLUMNS = {
    "customer": CUSTOMER_COLUMNS,
    "seller": SELLER_COLUMNS,
    "product": PRODUCT_COLUMNS,
    "store": STORE_COLUMNS,
    "supplier": SUPPLIER_COLUMNS,
    "sale": SALE_COLUMNS,
}
FOREIGN_KEYS = (
    ForeignKey("sale", "sale_customer_id", "customer", "customer_id"),
    ForeignKey("sale", "sale_seller_id", "seller", "seller_id"),
    ForeignKey("sale", "sale_product_id", "product", "product_id"),
    ForeignKey("seller_store", "seller_id", "seller", "seller_id"),
    ForeignKey("seller_store", "store_id", "store", "store_id"),
    ForeignKey("supplier_store", "supplier_id", "supplier", "supplier_id"),
    ForeignKey("supplier_store", "store_id", "store", "store_id"),
)


def schema(name: str) -> str:
    """Return a table's schema as a DDL string, with the primary key columns first."""
    key_fields = (f"{key} bigint" for key in PRIMARY_KEYS[name])
    non_key_fields = (
        f"{column} {SALE_COLUMNS_BY_NAME[column].type}"
        for column in _NON_KEY_COLUMNS.get(name, ())
    )
    return ", ".join([*key_fields, *non_key_fields])


def get_first_row_per_key(
    raw: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the typed ``columns`` of the first raw row for each parseable ``sale_<key>``.

    Only the id is cast for every row; the other columns are cast after deduplication.
    """
    keyed = raw.select(declared(f"sale_{key}", key), "row_id", *columns)
    first_rows = first_per_key(keyed.dropna(subset=[key]), [key], "row_id", columns)
    return first_rows.select(key, *map(declared, columns))


def customers(raw: DataFrame) -> DataFrame:
    return get_first_row_per_key(raw, "customer_id", CUSTOMER_COLUMNS)


def sellers(raw: DataFrame) -> DataFrame:
    return get_first_row_per_key(raw, "seller_id", SELLER_COLUMNS)


def products(raw: DataFrame) -> DataFrame:
    return get_first_row_per_key(raw, "product_id", PRODUCT_COLUMNS)


def get_distinct_attributes(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, each truncated to its declared length."""
    return raw.select(*map(declared, columns)).distinct()


def stores(raw: DataFrame) -> DataFrame:
    return add_row_numbers(
        get_distinct_attributes(raw, STORE_COLUMNS), STORE_COLUMNS, "store_id"
    )


def suppliers(raw: DataFrame) -> DataFrame:
    return add_row_numbers(
        get_distinct_attributes(raw, SUPPLIER_COLUMNS), SUPPLIER_COLUMNS, "supplier_id"
    )


def build_typed_sales(
    raw: DataFrame, columns: Sequence[str] = SALE_COLUMNS, start: int = 1
) -> DataFrame:
    """Cast every raw row to the declared types and assign a gapless ``sale_id`` in load order."""
    typed = raw.select("row_id", *map(declared, columns))
    return add_row_numbers(typed, ["row_id"], "sale_id", start).drop("row_id")


def build_seller_store_bridge(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Link each seller to every store that matches a ``store_phone`` on the seller's sales.

    A store has one phone, so distinct seller-phone pairs yield distinct seller-store pairs. The
    join output, which may be much larger, therefore needs no shuffle to deduplicate it.
    """
    seller_phone_pairs = raw.select(
        declared("sale_seller_id", "seller_id"), "store_phone"
    )
    store_phones = store.select("store_id", "store_phone")
    bridge = join_many_to_many(
        seller_phone_pairs.dropna().distinct(), store_phones, ["store_phone"]
    )
    return bridge.select("seller_id", "store_id")


def build_supplier_store_bridge(
    raw: DataFrame, supplier: DataFrame, store: DataFrame
) -> DataFrame:
    """Link every supplier and store whose phone numbers appear together on a sale."""
    bridge = _distinct_supplier_store_pairs(raw, "phone")
    for table, entity in ((supplier, "supplier"), (store, "store")):
        join_key = f"{entity}_phone"
        bridge = join_many_to_many(
            bridge, table.select(f"{entity}_id", join_key), [join_key]
        ).drop(join_key)
    return bridge


def count_bridge_rows(raw: DataFrame, match_on: str) -> DataFrame:
    """Count the rows ``build_supplier_store_bridge`` would return joining on ``name`` or ``phone``.

    Sizes are computed by multiplying per-key counts, without materialising supplier-store pairs.
    """
    count_lookups = [
        Lookup(
            get_distinct_attributes(raw, columns)
            .groupBy(f"{entity}_{match_on}")
            .agg(count("*").alias(entity)),
            [f"{entity}_{match_on}"],
        )
        for entity, columns in (
            ("supplier", SUPPLIER_COLUMNS),
            ("store", STORE_COLUMNS),
        )
    ]
    rows_per_pair = col("supplier") * col("store")
    return join_lookups(
        _distinct_supplier_store_pairs(raw, match_on), count_lookups
    ).agg(
        lit(match_on).alias("match_on"),
        count("*").alias("pair_count"),
        total(rows_per_pair).alias("bridge_rows"),
        coalesce(F.max(rows_per_pair), lit(0)).alias("largest_pair"),
    )


def _distinct_supplier_store_pairs(raw: DataFrame, match_on: str) -> DataFrame:
    return raw.select(f"supplier_{match_on}", f"store_{match_on}").dropna().distinct()
