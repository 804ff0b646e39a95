"""Publish reports as labelled graph nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, to_json

from tillroll.sinks.target import Layout, TableStore, Target

# Column-to-property renames that drop prefixes already implied by the node label.
SHORT_NAMES = {
    "Category": {"product_category": "category"},
    "Country": {"customer_country": "country"},
    "StoreLocation": {"store_country": "country", "store_city": "city"},
    "SupplierCountry": {"supplier_country": "country"},
}


class GraphTarget(Target):
    """Writes one node table per label: ``label``, ``key_name``, ``node_key`` and typed properties.

    Rows are deduplicated on the report's first column, keeping the last in report order; rows with
    a null key are dropped. A report with a composite key therefore loses rows, such as all but the
    last month of a year. The audit reports how many. With ``whole_keys``, rows are deduplicated on
    the report's full key, and a composite ``node_key`` is encoded as a JSON array.
    """

    kind = "graph"

    def __init__(self, store: TableStore, whole_keys: bool = False):
        super().__init__(store)
        self.whole_keys = whole_keys

    def key(self, layout: Layout) -> list[str]:
        return layout.key if self.whole_keys else layout.key[:1]

    def write(self, layout: Layout, df: DataFrame) -> DataFrame:
        properties = _property_names(layout)
        key_cols = properties[: len(self.key(layout))]
        key_parts = [col(name).cast("string") for name in key_cols]
        nodes_df = self.last_rows(layout, df).toDF(*properties)
        return self.store.replace(
            layout.label,
            nodes_df.select(
                lit(layout.label).alias("label"),
                lit(",".join(key_cols)).alias("key_name"),
                (
                    to_json(array(*key_parts)) if len(key_parts) > 1 else key_parts[0]
                ).alias("node_key"),
                *properties,
            ),
        )

    def read(self, layout: Layout) -> DataFrame:
        return (
            self.store.read(layout.label)
            .select(*_property_names(layout))
            .toDF(*layout.columns)
        )


def _property_names(layout: Layout) -> list[str]:
    short_names = SHORT_NAMES.get(layout.label, {})
    return [short_names.get(name, name) for name in layout.columns]
