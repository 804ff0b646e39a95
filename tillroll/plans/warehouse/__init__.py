"""The normalised warehouse: five entity tables, the sale table and two bridge tables."""

from tillroll.plans.warehouse.allocation import warehouse_store_allocation
from tillroll.plans.warehouse.jobs import (
    bridge_seller_store,
    bridge_size_check,
    bridge_supplier_store,
    norm_customer,
    norm_product,
    norm_sale,
    norm_seller,
    norm_store,
    norm_supplier,
    sale_detail,
    warehouse_category_revenue,
)
from tillroll.plans.warehouse.reload import warehouse_from_files, warehouse_reload
from tillroll.plans.warehouse.typed import typed_rejects, typed_sales

__all__ = [
    "bridge_seller_store",
    "bridge_size_check",
    "bridge_supplier_store",
    "norm_customer",
    "norm_product",
    "norm_sale",
    "norm_seller",
    "norm_store",
    "norm_supplier",
    "sale_detail",
    "typed_rejects",
    "typed_sales",
    "warehouse_category_revenue",
    "warehouse_from_files",
    "warehouse_reload",
    "warehouse_store_allocation",
]
