"""Publish reports as collections of JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tillroll.sinks.target import EXPLICIT_NULLS, Layout, Target


class JsonFolder:
    """Stores collections as folders of JSON Lines, the bulk import format of document stores."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").options(**EXPLICIT_NULLS).json(
            f"{self.folder}/{name}"
        )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a collection as raw JSON strings in a ``document`` column."""
        return self.spark.read.text(f"{self.folder}/{name}").toDF("document")


class DocumentTarget(Target):
    """Writes one collection per report and one document per row, with explicit nulls."""

    kind = "documents"
    folder_store = JsonFolder

    def read(self, layout: Layout) -> DataFrame:
        """Return the document fields, followed by the raw ``document`` if the store returns text."""
        stored_df = self.store.read(layout.table)
        if stored_df.columns != ["document"]:
            return stored_df.select(*layout.columns)
        parsed_df = stored_df.withColumn("fields", from_json("document", layout.schema))
        return parsed_df.select("fields.*", "document")
