"""Jobs that ingest CSV files from the drop folder into the raw tables."""

from tillroll.plans.ingest.file_checks import csv_header_check
from tillroll.plans.ingest.inferred_load import csv_load_inferred
from tillroll.plans.ingest.resumable_load import csv_load_resume
from tillroll.plans.ingest.text_load import csv_load_text
from tillroll.plans.ingest.typed_load import csv_load_typed

__all__ = [
    "csv_header_check",
    "csv_load_inferred",
    "csv_load_resume",
    "csv_load_text",
    "csv_load_typed",
]
