"""Export the warehouse as a property graph, with one table per node label or relationship type."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tillroll.errors import require_equal
from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.tables import create_labels_df, union_by_name
from tillroll.plans.warehouse.stored import Warehouse
from tillroll.sinks.target import TableStore
from tillroll.sources.connector import Connector
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, run_concurrently, temporary_steps

# The property used as the display name for each entity's nodes.
NAME_COLUMNS = {
    "customer": "customer_last_name",
    "seller": "seller_last_name",
    "product": "product_name",
    "store": "store_name",
    "supplier": "supplier_name",
}


class Relationship(NamedTuple):
    """A relationship's endpoint entities. Store edges come from bridge tables, others from sales."""

    start: str
    end: str

    def pairs(self, warehouse: Warehouse) -> DataFrame:
        """Return distinct (``from_id``, ``to_id``) pairs, with metrics for sales-based edges."""
        if self.end == "store":
            bridge_df = warehouse.read(f"{self.start}_store")
            return bridge_df.selectExpr(
                f"{self.start}_id AS from_id", "store_id AS to_id"
            )
        id_columns = (
            col(f"sale_{entity}_id").alias(f"{side}_id")
            for side, entity in self.sides()
        )
        agg_exprs = (
            "count(*) AS sales_count",
            "double(sum(sale_total_price)) AS total_revenue",
        )
        return warehouse.read("sale").groupBy(*id_columns).agg(*map(expr, agg_exprs))

    def sides(self) -> list[tuple[str, str]]:
        return [("from", self.start), ("to", self.end)]


RELATIONSHIPS = {
    "WORKS_AT": Relationship("seller", "store"),
    "DELIVERS_TO": Relationship("supplier", "store"),
    "BOUGHT": Relationship("customer", "product"),
    "SOLD": Relationship("seller", "product"),
}


@temporary_steps()
def export_graph(warehouse: Warehouse, graph: TableStore, lake: Lake) -> None:
    """Overwrite the graph's nodes and then its relationships, verifying each table's row count.

    Edges with a null or unmatched id are recorded in the lake's ``left_out_pairs`` and
    ``left_out_counts`` tables.
    """

    def write_and_verify(table: str, df: DataFrame) -> None:
        require_equal(f"rows of {table}", df.count(), graph.replace(table, df).count())

    def write_nodes(entity: str) -> None:
        write_and_verify(
            entity.title(),
            warehouse.read(entity).select(lit(entity.title()).alias("label"), "*"),
        )

    def write_edges(rel_type: str) -> DataFrame:
        relationship = RELATIONSHIPS[rel_type]
        endpoint_lookups = [
            _build_endpoint_lookup(
                side, entity, warehouse.read(entity), f"true AS has_{side}"
            )
            for side, entity in relationship.sides()
        ]
        edges_df = join_lookups(
            materialise(relationship.pairs(warehouse)), endpoint_lookups
        )
        flagged_df = materialise(edges_df.select(lit(rel_type).alias("rel_type"), "*"))
        write_and_verify(
            rel_type,
            flagged_df.filter("has_from AND has_to").drop("has_from", "has_to"),
        )
        return flagged_df.filter("(has_from AND has_to) IS NULL").drop(
            "has_from", "has_to"
        )

    run_concurrently(
        lake.spark, {entity: partial(write_nodes, entity) for entity in NAME_COLUMNS}
    )
    unmatched_by_type = run_concurrently(
        lake.spark,
        {rel_type: partial(write_edges, rel_type) for rel_type in RELATIONSHIPS},
    )
    unmatched_df = lake.replace(
        "left_out_pairs", union_by_name(unmatched_by_type.values())
    ).withColumn("pair", lit(1))
    all_types_df = union_by_name(
        [unmatched_df, create_labels_df(lake.spark, "rel_type", RELATIONSHIPS)]
    )
    counts_df = all_types_df.groupBy("rel_type").agg(count("pair").alias("pairs"))
    lake.replace("left_out_counts", counts_df)


def warehouse_graph_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the warehouse as nodes with typed properties, and relationships between them.

    Writes to the connector configured by ``spark.tillroll.warehouse_graph.*``, falling back to the
    ``warehouse_graph`` folder under ``output``. Returns the relationships with their endpoint names.
    """
    lake = Lake.for_output(spark, output, "warehouse_graph_export")
    fallback_lake = Lake(spark, f"{lake.folder}/warehouse_graph")
    graph = Connector.configured(spark, "warehouse_graph") or fallback_lake
    export_graph(Warehouse(spark, source), graph, lake)

    def read_edges_with_names(rel_type: str) -> DataFrame:
        endpoint_lookups = [
            _build_endpoint_lookup(
                side,
                entity,
                graph.read(entity.title()),
                f"{NAME_COLUMNS[entity]} AS {side}_name",
            )
            for side, entity in RELATIONSHIPS[rel_type].sides()
        ]
        return join_lookups(graph.read(rel_type), endpoint_lookups)

    return union_by_name(map(read_edges_with_names, RELATIONSHIPS)).select(
        "rel_type",
        "from_id",
        "to_id",
        "from_name",
        "to_name",
        "sales_count",
        "total_revenue",
    )


def _build_endpoint_lookup(
    side: str, entity: str, nodes_df: DataFrame, value_expr: str
) -> Lookup:
    return Lookup(
        nodes_df.selectExpr(f"{entity}_id AS {side}_id", value_expr), [f"{side}_id"]
    )
