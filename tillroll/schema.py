"""Schemas for the sale record and the tables shared between jobs.

The two raw tables, ``staged_sales`` (all text) and ``flat_sales`` (typed numbers), hold the sale
record after three load metadata columns: ``row_id``, ``source_file`` and ``loaded_at``. Jobs only
require that ``row_id`` is unique and sorts in load order, so it may be a number or a struct.
"""

from typing import NamedTuple


class SaleColumn(NamedTuple):
    """A column of the sale record; ``length`` is the maximum text length in characters."""

    name: str
    type: str = "string"
    length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def is_number(self) -> bool:
        return self.type not in ("string", "date")


# The fifty columns of a sales export in file order, with their declared types and lengths.
SALE_RECORD = (
    SaleColumn("id", "bigint"),
    SaleColumn("customer_first_name", length=50),
    SaleColumn("customer_last_name", length=50),
    SaleColumn("customer_age", "int"),
    SaleColumn("customer_email", length=100),
    SaleColumn("customer_country", length=100),
    SaleColumn("customer_postal_code", length=50),
    SaleColumn("customer_pet_type", length=20),
    SaleColumn("customer_pet_name", length=100),
    SaleColumn("customer_pet_breed", length=100),
    SaleColumn("seller_first_name", length=50),
    SaleColumn("seller_last_name", length=50),
    SaleColumn("seller_email", length=100),
    SaleColumn("seller_country", length=100),
    SaleColumn("seller_postal_code", length=50),
    SaleColumn("product_name", length=100),
    SaleColumn("product_category", length=50),
    SaleColumn("product_price", "decimal(10,2)"),
    SaleColumn("product_quantity", "int"),
    SaleColumn("sale_date", "date"),
    SaleColumn("sale_customer_id", "bigint"),
    SaleColumn("sale_seller_id", "bigint"),
    SaleColumn("sale_product_id", "bigint"),
    SaleColumn("sale_quantity", "int"),
    SaleColumn("sale_total_price", "decimal(10,2)"),
    SaleColumn("store_name", length=100),
    SaleColumn("store_location", length=200),
    SaleColumn("store_city", length=50),
    SaleColumn("store_state", length=10),
    SaleColumn("store_country", length=100),
    SaleColumn("store_phone", length=20),
    SaleColumn("store_email", length=100),
    SaleColumn("pet_category", length=50),
    SaleColumn("product_weight", "decimal(6,2)"),
    SaleColumn("product_color", length=20),
    SaleColumn("product_size", length=20),
    SaleColumn("product_brand", length=50),
    SaleColumn("product_material", length=50),
    SaleColumn("product_description"),
    SaleColumn("product_rating", "decimal(3,1)"),
    SaleColumn("product_reviews", "int"),
    SaleColumn("product_release_date", "date"),
    SaleColumn("product_expiry_date", "date"),
    SaleColumn("supplier_name", length=100),
    SaleColumn("supplier_contact", length=50),
    SaleColumn("supplier_email", length=100),
    SaleColumn("supplier_phone", length=20),
    SaleColumn("supplier_address", length=50),
    SaleColumn("supplier_city", length=50),
    SaleColumn("supplier_country", length=100),
)
SALE_COLUMNS = tuple(column.name for column in SALE_RECORD)
SALE_COLUMNS_BY_NAME = {column.name: column for column in SALE_RECORD}

# Stores and suppliers have no source ids. The warehouse uses all their columns as the natural key.
STORE_COLUMNS = tuple(name for name in SALE_COLUMNS if name.startswith("store_"))
SUPPLIER_COLUMNS = tuple(name for name in SALE_COLUMNS if name.startswith("supplier_"))

# The star schema uses their dimension attributes instead; the order determines the surrogate keys.
STORE_ATTRIBUTES = ("store_name", "store_city", "store_country")
SUPPLIER_ATTRIBUTES = (
    "supplier_name",
    "supplier_email",
    "supplier_country",
    "supplier_city",
    "supplier_address",
    "supplier_phone",
)
CUSTOMER_ATTRIBUTES = ("customer_first_name", "customer_last_name", "customer_country")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_category",
    "product_rating",
    "product_reviews",
)

LOADER_COLUMNS = ("row_id", "source_file", "loaded_at")
_LOADER_SCHEMA = "row_id bigint, source_file string, loaded_at timestamp_ntz"
RAW_SCHEMAS = {
    "staged_sales": ", ".join(
        [_LOADER_SCHEMA, *(f"{name} string" for name in SALE_COLUMNS)]
    ),
    "flat_sales": ", ".join(
        [
            _LOADER_SCHEMA,
            *(f"{c.name} {c.type if c.is_number else 'string'}" for c in SALE_RECORD),
        ]
    ),
}

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_store": "store_id",
    "dim_supplier": "supplier_id",
    "dim_date": "date_id",
}

STAR_SCHEMAS = {
    "dim_customer": (
        "customer_id bigint, customer_first_name string, customer_last_name string, "
        "customer_country string"
    ),
    "dim_product": (
        "product_id bigint, product_name string, product_category string, "
        "product_rating double, product_reviews int"
    ),
    "dim_store": "store_id bigint, store_name string, store_city string, store_country string",
    "dim_supplier": (
        "supplier_id bigint, supplier_name string, supplier_email string, "
        "supplier_country string, supplier_city string, supplier_address string, "
        "supplier_phone string"
    ),
    "dim_date": "date_id bigint, full_date date, year int, month int, day int",
    "fact_sales": (
        "transaction_id bigint, customer_id bigint, product_id bigint, store_id bigint, "
        "supplier_id bigint, date_id bigint, revenue decimal(10,2), quantity int, "
        "review_rating double"
    ),
}
