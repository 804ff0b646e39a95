"""Read access to the stored warehouse for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.warehouse.tables import PRIMARY_KEYS
from tillroll.sources.filesystem import exists
from tillroll.sources.lake import Lake

DUMP_PREFIX = "wh_"


class Warehouse:
    """Reader for the eight warehouse tables in a folder, from either the load jobs or a dump.

    In a dump, table names are prefixed with ``wh_`` and both bridges are stored in one table,
    ``wh_store_link``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lake = Lake(spark, folder)
        has_load_output, has_dump = (
            exists(spark, self.lake.path(f"{prefix}sale"))
            for prefix in ("", DUMP_PREFIX)
        )
        self.is_dump = has_dump and not has_load_output

    def read(self, name: str) -> DataFrame:
        if not self.is_dump:
            return self.lake.read(name)
        if len(key_columns := PRIMARY_KEYS[name]) == 1:
            return self.lake.read(DUMP_PREFIX + name)
        return (
            self.lake.read(f"{DUMP_PREFIX}store_link")
            .select(*key_columns)
            .dropna()
            .distinct()
        )
