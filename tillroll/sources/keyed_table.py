"""A lake table with one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.operators.picking import last_per_key
from tillroll.sources.lake import Lake


class KeyedTable:
    """A merge-on-read table: upserts append changed rows, and reads return the latest per key.

    Write cost therefore depends on the number of changed rows, not on the size of the table.
    """

    def __init__(self, lake: Lake, name: str, key: Sequence[str]):
        self.lake = lake
        self.name = name
        self.key = key

    def batches(self) -> list[str]:
        """Return the names of the batches upserted since the last compaction."""
        return self.lake.batches(self.name)

    def upsert(self, df: DataFrame, batch: str | int) -> DataFrame:
        """Upsert the rows by key and return them. Idempotent per batch name."""
        versioned_df = df.withColumn("revision", lit(len(self.batches()) + 1))
        return self.lake.append(self.name, versioned_df, batch).drop("revision")

    def read(self) -> DataFrame:
        revisions_df = self.lake.read(self.name)
        value_cols = revisions_df.drop("revision", *self.key).columns
        return last_per_key(revisions_df, self.key, "revision", value_cols)

    def compact(self) -> None:
        """Rewrite the table without superseded rows. This also clears the batch name history."""
        self.lake.swap(self.name, self.read().withColumn("revision", lit(0)))
