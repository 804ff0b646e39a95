"""Incremental jobs that apply a new load to existing tables instead of rebuilding them.

These jobs modify the tables in ``output``. Any missing star schema table is first copied from
``source``; pass the same folder for both to update in place.
"""

from tillroll.plans.incremental.daily import daily_refresh, table_compaction
from tillroll.plans.incremental.dimensions import (
    customer_insert_ignore,
    product_upsert_latest,
    store_dimension_extend,
)
from tillroll.plans.incremental.history import customer_history, product_price_history
from tillroll.plans.incremental.loads import (
    monthly_trends_refresh,
    star_incremental_load,
)
from tillroll.plans.incremental.parked import parked_sales_release
from tillroll.plans.incremental.warehouse import warehouse_incremental_load

__all__ = [
    "customer_history",
    "customer_insert_ignore",
    "daily_refresh",
    "monthly_trends_refresh",
    "parked_sales_release",
    "product_price_history",
    "product_upsert_latest",
    "star_incremental_load",
    "store_dimension_extend",
    "table_compaction",
    "warehouse_incremental_load",
]
