"""Export the raw table as a folder of CSV files that any ingestion job can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import require_equal
from tillroll.operators.tables import compute_table_checksum
from tillroll.plans.ingest.text_load import (
    get_accepted_rows,
    parse_and_validate,
    refused_files,
)
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.drop_folder import IS_CSV, read_drop_folder
from tillroll.sources.lake import Lake
from tillroll.workspace import temporary_steps

# Match the CSV dialect of the sales exports: nulls are empty fields and empty strings are "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORDS_PER_FILE = 100_000


def csv_folder_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Export the string-typed raw table as CSV files and verify them with a round-trip load.

    Overwrites the ``csv_export`` folder under ``output`` and writes each file's size and record
    count to ``exported_files``. Returns the reloaded rows.
    """
    sales_df = Lake(spark, source).read("staged_sales").select(*SALE_COLUMNS)
    lake = Lake.for_output(spark, output, "csv_folder_export")
    export_path = f"{lake.folder}/csv_export"
    sales_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(
        export_path, "overwrite"
    )

    with temporary_steps():
        parsed_df = parse_and_validate(
            read_drop_folder(spark, export_path).filter(IS_CSV)
        )
        reloaded_df = lake.replace(
            "exported_sales", get_accepted_rows(parsed_df, refused_files(parsed_df))
        )
    record_counts_df = reloaded_df.groupBy(
        col("source_file").alias("file_name")
    ).count()
    file_sizes_df = spark.read.load(export_path, "binaryFile").selectExpr(
        "substring_index(path, '/', -1) AS file_name", "length AS file_bytes"
    )
    manifest_df = file_sizes_df.join(record_counts_df, "file_name", "left").fillna(0)
    lake.replace(
        "exported_files", manifest_df.withColumnRenamed("count", "record_count")
    )
    result_df = reloaded_df.select(*SALE_COLUMNS)
    require_equal(
        "exported rows and checksum",
        compute_table_checksum(sales_df),
        compute_table_checksum(result_df),
    )
    return result_df
