"""Ad hoc Spark SQL queries over the lake's tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.lake import Lake


def create_views(lake: Lake) -> None:
    """Register each table in the lake as a session-scoped temporary view with the same name."""
    for name in lake.tables():
        lake.read(name).createOrReplaceTempView(f"`{name}`")


def run_sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Run a Spark SQL query that can reference the tables in ``source`` by name."""
    create_views(Lake(spark, source))
    return spark.sql(query)
