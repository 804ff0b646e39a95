"""One publishing job per target type. Each returns data read back from its target."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillroll.operators.tables import create_labels_df, union_by_name
from tillroll.plans.reports import catalogue
from tillroll.plans.star.stored import Star
from tillroll.sinks import (
    TARGETS,
    DocumentTarget,
    GraphTarget,
    KeyValueTarget,
    RelationalTarget,
    Target,
    WideColumnTarget,
)
from tillroll.sources.database import Database
from tillroll.sources.lake import Lake
from tillroll.workspace import run_concurrently, temporary_steps

log = logging.getLogger(__name__)


@temporary_steps()
def publish(star: Star, targets: Sequence[Target]) -> DataFrame:
    """Compute the fourteen reports once, publish them to each target, and return the audits."""
    reports = catalogue.compute_published_reports(star)
    tasks = {
        str(index): partial(target.publish, reports)
        for index, target in enumerate(targets)
    }
    return union_by_name(run_concurrently(star.lake.spark, tasks).values())


def resolve_targets(targets: Sequence[str | Target], lake: Lake) -> list[Target]:
    """Resolve target names to targets in ``lake``, passing ``Target`` instances through."""
    unknown_names = [
        target
        for target in targets
        if isinstance(target, str) and target not in TARGETS
    ]
    if unknown_names or not targets:
        raise ValueError(
            f"choose one or more targets among {list(TARGETS)}, not {unknown_names}"
        )
    return [
        TARGETS[target].under(lake) if isinstance(target, str) else target
        for target in targets
    ]


def publish_all(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    targets: Sequence[str | Target] = tuple(TARGETS),
) -> DataFrame:
    """Compute each report once from a stored star schema and publish it to multiple targets.

    Writes and returns ``publishing_audit``, which gives the stored row count per report and
    target, and the number of rows dropped because of null or duplicate keys.
    """
    lake = Lake.for_output(spark, output, "publish_all")
    resolved_targets = resolve_targets(targets, lake)
    return lake.replace(
        "publishing_audit", publish(Star.at(spark, source), resolved_targets)
    )


def publish_relational(
    spark: SparkSession, source: str, output: str | None = None, url: str | None = None
) -> DataFrame:
    """Publish the reports as tables, in a lake or at a JDBC ``url``, and list the stored tables.

    ``revenue_sum`` is a control total and is null for top-N reports.
    """
    star = Star.at(spark, source)
    if log.isEnabledFor(logging.INFO):
        log.info("row counts of the star: %s", star.row_counts())
    if url:
        target = RelationalTarget(Database(spark, url))
    else:
        target = RelationalTarget.under(
            Lake.for_output(spark, output, "publish_relational")
        )
    publish(star, [target])

    published_tables = [
        target.read(report.layout).selectExpr(
            f"'{report.layout.table}' AS table_name",
            "true AS is_row",
            f"{'double(NULL)' if report.limit else 'total_revenue'} AS revenue",
        )
        for report in catalogue.PUBLISHED_REPORTS
    ]
    table_names = create_labels_df(
        spark,
        "table_name",
        (report.layout.table for report in catalogue.PUBLISHED_REPORTS),
    )
    return (
        union_by_name([*published_tables, table_names])
        .groupBy("table_name")
        .agg(
            count("is_row").alias("row_count"),
            expr("double(sum(cast(revenue AS decimal(28,2)))) AS revenue_sum"),
        )
    )


def publish_wide_column(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the reports as tables with primary keys, and read back ``top_customers``."""
    target = _publish_to_target(WideColumnTarget, spark, source, output)
    return target.read(catalogue.top_customers.layout)


def publish_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the reports as JSON documents, and read back ``stores_by_location``."""
    target = _publish_to_target(DocumentTarget, spark, source, output)
    return target.read(catalogue.stores_by_location.layout)


def publish_graph_nodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    whole_keys: bool = False,
) -> DataFrame:
    """Publish the reports as graph nodes, and return the nodes of the two labels that merge rows.

    ``detail`` identifies the row retained by the merge: each year's last month and each country's
    lowest-revenue city. With ``whole_keys``, every month and city gets a separate node.
    """
    target = _publish_to_target(
        GraphTarget, spark, source, output, whole_keys=whole_keys
    )

    def read_nodes(report: catalogue.Report, sales_count_column: str) -> DataFrame:
        key_column, detail_column, *_ = report.layout.columns
        return target.read(report.layout).selectExpr(
            f"'{report.layout.label}' AS label",
            f"string({key_column}) AS node_key",
            f"string({detail_column}) AS detail",
            "total_revenue",
            f"{sales_count_column} AS sales_count",
        )

    month_nodes = read_nodes(catalogue.monthly_trends, "sales_count")
    return month_nodes.unionByName(
        read_nodes(catalogue.stores_by_location, "total_sales")
    )


def publish_key_value(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each report as a JSON array under one key, and read back ``revenue_by_category``."""
    target = _publish_to_target(KeyValueTarget, spark, source, output)
    log.info(
        "stored keys: %s", sorted(row.entry_key for row in target.keys().collect())
    )
    return target.read(catalogue.revenue_by_category.layout)


def _publish_to_target(
    target_cls: type[Target],
    spark: SparkSession,
    source: str,
    output: str | None,
    **options,
) -> Target:
    """Publish to one target under ``output``, and store its audit there as ``<kind>_audit``."""
    lake = Lake.for_output(spark, output, f"publish_{target_cls.kind}")
    target = target_cls.under(lake, **options)
    lake.replace(f"{target_cls.kind}_audit", publish(Star.at(spark, source), [target]))
    return target
