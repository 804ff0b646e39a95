"""Read and write tables through any Spark data source available on the cluster."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import get_settings_by_prefix


class Connector:
    """Wraps a Spark data source; ``{table}`` in an option value is replaced by the table name.

    For example: ``Connector(spark, "mongodb", {"database": "reports", "collection": "{table}"})``.
    """

    def __init__(
        self, spark: SparkSession, format_name: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.format_name = format_name
        self.options = dict(options)

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> "Connector | None":
        """Build a connector from the ``spark.tillroll.<name>.*`` settings, or return None if unset.

        ``format`` names the data source, and all other settings are passed as its options.
        """
        options = get_settings_by_prefix(spark, name)
        if not options:
            return None
        if "format" not in options:
            raise ValueError(
                f"spark.tillroll.{name}.format must name a Spark data source"
            )
        return cls(spark, options.pop("format"), options)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.format(self.format_name).options(**self._options(name)).mode(
            "overwrite"
        ).save()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self.format_name)
            .options(**self._options(name))
            .load()
        )

    def _options(self, name: str) -> dict[str, str]:
        return {
            option: value.replace("{table}", name)
            for option, value in self.options.items()
        }
