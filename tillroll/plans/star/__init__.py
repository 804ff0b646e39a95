"""The star schema: five dimension tables and the sales fact table."""

from tillroll.plans.star.build import star_build, star_build_one_fact_per_sale
from tillroll.plans.star.dimensions import (
    star_dim_customer,
    star_dim_date,
    star_dim_product,
    star_dim_store,
    star_dim_supplier,
)
from tillroll.plans.star.repair import star_repair

__all__ = [
    "star_build",
    "star_build_one_fact_per_sale",
    "star_dim_customer",
    "star_dim_date",
    "star_dim_product",
    "star_dim_store",
    "star_dim_supplier",
    "star_repair",
]
