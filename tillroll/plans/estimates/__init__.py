"""Low-cost approximate aggregations with known error bounds, based on fixed-size sketches."""

from tillroll.plans.estimates.jobs import (
    approx_column_distincts,
    approx_customers_by_period,
    approx_hot_keys,
    approx_revenue_quantiles,
)

__all__ = [
    "approx_column_distincts",
    "approx_customers_by_period",
    "approx_hot_keys",
    "approx_revenue_quantiles",
]
