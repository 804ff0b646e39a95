"""Data lake imports and exports: databases, CSV, a wide table, a property graph and ad hoc SQL."""

from tillroll.plans.exchange.csv_export import csv_folder_export
from tillroll.plans.exchange.graph_export import warehouse_graph_export
from tillroll.plans.exchange.views import run_sql
from tillroll.plans.exchange.wide import star_wide_export

__all__ = [
    "csv_folder_export",
    "run_sql",
    "star_wide_export",
    "warehouse_graph_export",
]
