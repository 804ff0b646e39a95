"""Models trained on sales data: categories, segments, recommendations, forecasts and demand."""

from tillroll.plans.models.categories import product_category_fill
from tillroll.plans.models.demand import demand_price_rating_model
from tillroll.plans.models.forecast import country_revenue_forecast
from tillroll.plans.models.recommendations import product_recommendations
from tillroll.plans.models.segments import customer_segments

__all__ = [
    "country_revenue_forecast",
    "customer_segments",
    "demand_price_rating_model",
    "product_category_fill",
    "product_recommendations",
]
