"""Network jobs: entity resolution, supply network centrality and market basket analysis."""

from tillroll.plans.networks.baskets import (
    frequent_product_sets,
    products_bought_together,
)
from tillroll.plans.networks.identities import (
    customer_identity_groups,
    store_name_near_duplicates,
    supplier_identity_groups,
)
from tillroll.plans.networks.supply import supply_network_rank

__all__ = [
    "customer_identity_groups",
    "frequent_product_sets",
    "products_bought_together",
    "store_name_near_duplicates",
    "supplier_identity_groups",
    "supply_network_rank",
]
