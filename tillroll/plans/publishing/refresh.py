"""End-to-end pipeline: drop folder to raw table, star schema, reports and publishing targets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.tables import row_counts, union_by_name
from tillroll.plans.ingest.typed_load import load_typed
from tillroll.plans.publishing.jobs import resolve_targets, publish
from tillroll.plans.reports import catalogue
from tillroll.plans.star.build import build_exact_star, build_star
from tillroll.plans.star.stored import Star
from tillroll.sinks import TARGETS, Target
from tillroll.sources.drop_folder import read_drop_folder
from tillroll.sources.lake import Lake

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    targets: Sequence[str | Target] = tuple(TARGETS),
    one_fact_per_sale: bool = False,
) -> DataFrame:
    """Load a drop folder, build the star schema and publish all fourteen reports to ``targets``.

    The run stops at the first failed stage. Each stage overwrites its tables using the previous
    stage's stored output, so rerunning is always safe. Row counts are written to ``refresh_counts``
    and ``publishing_audit``. Returns the monthly trends read back from each target.
    The star schema is built as in ``star_build``; set ``one_fact_per_sale`` to avoid join fan-out.
    """
    lake = Lake.for_output(spark, output, "full_refresh")
    resolved_targets = resolve_targets(targets, lake)

    flat_sales = load_typed(read_drop_folder(spark, source), lake)
    star_tables = (
        build_exact_star(flat_sales, lake)
        if one_fact_per_sale
        else build_star(flat_sales, lake)
    )
    lake.replace(
        "refresh_counts", row_counts({"flat_sales": flat_sales, **star_tables})
    )
    log.info("the star is built")
    lake.replace("publishing_audit", publish(Star(lake), resolved_targets))
    log.info("the reports are published")

    return union_by_name(
        target.read(catalogue.monthly_trends.layout).selectExpr(
            f"'{target.kind}' AS target",
            "year",
            "month",
            "sales_count",
            "total_revenue",
            "total_quantity",
        )
        for target in resolved_targets
    )
