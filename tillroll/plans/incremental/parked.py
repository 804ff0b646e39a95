"""Release parked sales to the fact table once their store and supplier dimension rows arrive.

Pending sales are stored in ``waiting_sales``. A release first records its sales in
``released_sales``, then appends their dimension rows and facts, and finally replaces the pending
table with the remaining sales. The release's batch id is derived from the pending table's next
version, so an interrupted release resumes with the same sales.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.tables import union_by_name
from tillroll.plans.incremental.loads import append_to_star, seed_star
from tillroll.plans.star.build import (
    FACT_COLUMNS,
    SOURCE_FACT_COLUMNS,
    deduplicate_dimension,
)
from tillroll.plans.star.stored import Star
from tillroll.schema import (
    LOADER_COLUMNS,
    SALE_COLUMNS,
    STORE_ATTRIBUTES,
    SUPPLIER_ATTRIBUTES,
)
from tillroll.sources.intake import Intake
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, temporary_steps

PENDING_TABLE = "waiting_sales"
RELEASED_TABLE = "released_sales"
RELEASE_BATCH_PREFIX = "release-"

_RAW_COLUMNS = (*LOADER_COLUMNS, *SALE_COLUMNS)


def build_store_supplier_lookups(star: Star) -> list[Lookup]:
    """Build lookups that resolve store and supplier attributes to the lowest matching id, if any."""
    return [
        Lookup(
            deduplicate_dimension(dimension, key, attributes),
            attributes,
            nulls_match=True,
        )
        for dimension, key, attributes in (
            (star.suppliers, "supplier_id", SUPPLIER_ATTRIBUTES),
            (star.stores, "store_id", STORE_ATTRIBUTES),
        )
    ]


def release_matched_sales(lake: Lake) -> None:
    """Move pending sales that match both a store and a supplier into the star schema."""
    batch_id = _get_next_release_batch_id(lake)
    with temporary_steps():
        pending = lake.read(PENDING_TABLE).select(*_RAW_COLUMNS)
        enriched = materialise(
            join_lookups(pending, build_store_supplier_lookups(Star(lake)), "row_id")
        )
        matched = enriched.dropna(subset=["store_id", "supplier_id"]).select(
            *_RAW_COLUMNS
        )
        released = lake.append(RELEASED_TABLE, matched, batch_id)
        append_to_star(lake, released, batch_id)
        remaining = enriched.join(released, list(LOADER_COLUMNS), "left_anti")
        lake.swap(
            PENDING_TABLE, remaining.select(*_RAW_COLUMNS, "store_id", "supplier_id")
        )


def parked_sales_release(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    parked: str | None = None,
) -> DataFrame:
    """Load each parked sale as a fact exactly once, when its store and supplier can be resolved.

    Reads the sales parked by ``stream_fact_lookup`` from the ``parked`` folder, or else from
    ``output`` or ``source``. Without such a table, all of the source's ``flat_sales`` are used.
    Returns the facts of all sales released so far, plus the pending sales with any resolved ids.
    """
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "parked_sales_release")
    seed_star(lake, source_lake)
    if lake.has_batch(RELEASED_TABLE, _get_next_release_batch_id(lake)):
        release_matched_sales(lake)
    candidate_lakes = [Lake(spark, parked)] if parked else []
    candidate_lakes += [
        candidate for candidate in (lake, source_lake) if candidate.has("parked_sales")
    ]
    incoming = (
        candidate_lakes[0].read("parked_sales")
        if candidate_lakes
        else source_lake.read("flat_sales")
    )
    Intake(lake, PENDING_TABLE).apply_new(
        incoming, partial(_append_pending_sales, lake)
    )
    release_matched_sales(lake)

    release_batch_ids = [
        batch_id
        for batch_id in lake.batches("fact_sales")
        if batch_id.startswith(RELEASE_BATCH_PREFIX)
    ]
    facts = lake.read_batch("fact_sales", *release_batch_ids).withColumn(
        "released", lit(True)
    )
    pending = lake.read(PENDING_TABLE).selectExpr(
        *SOURCE_FACT_COLUMNS, "store_id", "supplier_id", "false AS released"
    )
    return union_by_name([facts, pending]).select(
        "row_id", "released", *FACT_COLUMNS[1:]
    )


def _append_pending_sales(lake: Lake, sales: DataFrame, load: str) -> None:
    null_keys = ("bigint(NULL) AS store_id", "bigint(NULL) AS supplier_id")
    lake.append(PENDING_TABLE, sales.selectExpr(*_RAW_COLUMNS, *null_keys), load)


def _get_next_release_batch_id(lake: Lake) -> str:
    return f"{RELEASE_BATCH_PREFIX}{lake.version(PENDING_TABLE) + 1}"
