"""Record-level streaming jobs: ingestion, deduplication and fact enrichment."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    from_json,
    is_valid_utf8,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillroll.functions.measures import total
from tillroll.functions.parsing import declared, parse_sale_date
from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.tables import union_by_name
from tillroll.plans.incremental.parked import build_store_supplier_lookups
from tillroll.plans.ingest.resumable_load import exclude_files_loaded_by_others
from tillroll.plans.star.build import SOURCE_FACT_COLUMNS
from tillroll.plans.star.stored import Star
from tillroll.schema import LOADER_COLUMNS, SALE_COLUMNS
from tillroll.sources.drop_folder import IS_CSV, parse_records, split_into_chunks
from tillroll.sources.lake import Lake
from tillroll.streaming.runner import DEFAULT_NUM_BATCHES, Stream
from tillroll.workspace import materialise

NUM_SALT_BUCKETS = 256
WRITER_PREFIX = "stream-"

_LOOKUP_COLUMNS = (
    "store_id",
    "supplier_id",
    "customer_known",
    "product_known",
    "sale_day",
)


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest CSV files as they arrive and return loaded and quarantined row counts per file.

    Records with fifty fields are mapped by position and appended to ``staged_sales``. All others
    are written verbatim to ``quarantined_records``.
    """
    lake = Lake.for_output(spark, output, "stream_csv_ingest")
    stream = Stream(lake, "quarantined_records", batches)
    field_exprs = [
        f"fields[{index}] AS {name}" for index, name in enumerate(SALE_COLUMNS)
    ]

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        csv_files = exclude_files_loaded_by_others(
            files.filter(IS_CSV), lake, WRITER_PREFIX
        )
        records = parse_records(split_into_chunks(csv_files)).selectExpr(
            *LOADER_COLUMNS,
            f"if(size(fields) = {len(SALE_COLUMNS)}, fields, NULL) AS fields",
            f"if(size(fields) = {len(SALE_COLUMNS)}, NULL, record) AS record",
        )
        with _persisted(records):
            valid_records = records.filter("record IS NULL").selectExpr(
                *LOADER_COLUMNS, *field_exprs
            )
            lake.append("staged_sales", valid_records, f"{WRITER_PREFIX}{batch_id}")
            malformed_records = records.filter("record IS NOT NULL").drop("fields")
            lake.append("quarantined_records", malformed_records, batch_id)

    stream.run(stream.follow_drop_folder(source), ingest_batch)
    loaded_records = lake.read("staged_sales").select(
        "source_file", declared("sale_total_price"), lit(True).alias("is_loaded")
    )
    return (
        union_by_name(
            [loaded_records, lake.read("quarantined_records").select("source_file")]
        )
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count("is_loaded").alias("loaded_rows"),
            count_if(isnull("is_loaded")).alias("quarantined_rows"),
            total("sale_total_price").cast("double").alias("total_revenue"),
        )
    )


def stream_drop_resent_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Deduplicate sales into ``distinct_sales``, however often or late they are resent.

    The state store holds only a 32-byte hash of the fifty columns. Rows are first deduplicated
    within salt buckets, so a heavily duplicated record cannot overload a single task.
    String columns are packed into a JSON array to avoid per-string shuffle offsets and padding.
    """
    lake = Lake.for_output(spark, output, "stream_drop_resent_sales")
    stream = Stream(lake, "distinct_sales", batches)
    dedup_keys = {
        "fingerprint": unhex(sha2(to_json(struct(*SALE_COLUMNS)), 256)),
        "salt": pmod(xxhash64("row_id"), lit(NUM_SALT_BUCKETS)),
    }
    sales = stream.follow_table(source, "flat_sales")
    string_columns = [
        name
        for name, dtype in sales.dtypes
        if name in SALE_COLUMNS and dtype == "string"
    ]
    distinct_sales = (
        sales.withColumns(dedup_keys)
        .transform(_pack_string_columns, string_columns)
        .dropDuplicates(["fingerprint", "salt"])
        .dropDuplicates(["fingerprint"])
        .transform(_unpack_string_columns, string_columns)
        .to(sales.schema)
    )
    sale_columns = (name for name in SALE_COLUMNS if name.startswith("sale_"))
    return stream.append_all(distinct_sales).select("row_id", "id", *sale_columns)


def enrich_with_dimensions(sales: DataFrame, star: Star) -> DataFrame:
    """Join raw sales to the dimensions to build fact rows; unmatched dimension IDs are null."""

    def build_existence_lookup(dimension: DataFrame, entity: str) -> Lookup:
        ids = dimension.selectExpr(
            f"{entity}_id AS sale_{entity}_id", f"true AS {entity}_known"
        )
        return Lookup(ids.distinct(), [f"sale_{entity}_id"])

    lookups = [
        *build_store_supplier_lookups(star),
        build_existence_lookup(star.customers, "customer"),
        build_existence_lookup(star.products, "product"),
    ]
    return (
        join_lookups(sales, lookups, spread_by="row_id")
        .withColumn("sale_day", parse_sale_date())
        .fillna(False, ["customer_known", "product_known"])
        .selectExpr(*SOURCE_FACT_COLUMNS, *_LOOKUP_COLUMNS)
    )


def stream_fact_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load incoming sales into ``live_facts``, parking those with an unknown store or supplier.

    Parked sales are stored in full in ``parked_sales``, to load once their dimension rows arrive.
    Only fact columns go through the lookups; parked rows are joined back for the remaining columns.
    """
    lake = Lake.for_output(spark, output, "stream_fact_lookup")
    stream = Stream(lake, "live_facts", batches)
    is_parked = expr("store_id IS NULL OR supplier_id IS NULL")

    def load_batch(sales: DataFrame, batch_id: int) -> None:
        facts = enrich_with_dimensions(sales, Star.at(sales.sparkSession, source))
        with _persisted(facts):
            unmatched_facts = materialise(
                facts.filter(is_parked).select("row_id", *_LOOKUP_COLUMNS)
            )
            parked_sales = lake.append(
                "parked_sales", sales.join(unmatched_facts, "row_id"), batch_id
            )
            # Rows stored as parked stay parked, even if their dimensions arrive before a restart.
            lake.append(
                "live_facts", facts.join(parked_sales, "row_id", "left_anti"), batch_id
            )

    stream.run(stream.follow_table(source, "flat_sales"), load_batch)
    parked_sales = lake.read("parked_sales").selectExpr(
        *SOURCE_FACT_COLUMNS, *_LOOKUP_COLUMNS
    )
    all_sales = union_by_name([lake.read("live_facts"), parked_sales])
    return all_sales.select(
        "row_id", *_LOOKUP_COLUMNS, "revenue", is_parked.alias("parked")
    )


def _pack_string_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pack the columns as JSON, or as an array if they hold invalid UTF-8 that JSON would alter."""
    values = array(*names)
    is_valid = is_valid_utf8(concat_ws(" ", *names))
    packed_columns = {
        "_json": when(is_valid, to_json(values)),
        "_texts": when(~is_valid, values),
    }
    return rows.withColumns(packed_columns).drop(*names)


def _unpack_string_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reverse ``_pack_string_columns``; the restored columns come last in the schema."""
    parsed_df = rows.withColumn(
        "_texts", coalesce("_texts", from_json("_json", "array<string>"))
    )
    columns = {name: col("_texts")[index] for index, name in enumerate(names)}
    return parsed_df.withColumns(columns).drop("_json", "_texts")


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[None]:
    """Persist the DataFrame within the block to avoid recomputing it for each write."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
