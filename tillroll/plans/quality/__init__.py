"""Data quality jobs: raw data profiling, star schema key checks and source reconciliation."""

from tillroll.plans.quality.dependencies import key_dependency_check
from tillroll.plans.quality.keys import (
    star_foreign_key_check,
    star_primary_key_check,
    table_row_counts,
)
from tillroll.plans.quality.profile import (
    column_extreme_values,
    column_length_histogram,
    column_profile,
    infer_column_types,
    store_attribute_variants,
)
from tillroll.plans.quality.rules import load_lateness, sale_rule_check
from tillroll.plans.quality.sales import fact_source_reconciliation, unit_price_outliers

__all__ = [
    "column_extreme_values",
    "column_length_histogram",
    "column_profile",
    "fact_source_reconciliation",
    "infer_column_types",
    "key_dependency_check",
    "load_lateness",
    "sale_rule_check",
    "star_foreign_key_check",
    "star_primary_key_check",
    "store_attribute_variants",
    "table_row_counts",
    "unit_price_outliers",
]
