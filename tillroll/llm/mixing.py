"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each source gets a target word count, which determines the expected number of copies of its
documents. A random offset is added to the running sum of these within the source, and a document is
emitted once for every integer the sum crosses at its row. Its copy count is therefore the expected
count rounded down or up. Ordering documents by size keeps each source's sampled word count within
the length of its longest document of the target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import partition_salt, text_or_empty, deterministic_uniform
from tillroll.operators.lookup import join_lookup
from tillroll.operators.ordered import add_row_numbers, add_window_columns
from tillroll.workspace import materialise, materialise_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so rounding errors cannot produce an extra copy.
DECIMAL_TYPE = "decimal(22, 15)"
# Spark reduces the scale as decimal sums widen, so leave the last few decimal places unused.
DECIMAL_PLACES = 12
# Rows with more duplicates than this are numbered across multiple tasks.
DUPLICATES_PER_TASK = 1_000

WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return assign_weights


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [asc_nulls_last("source")], "place", start=0
        )
        weights = array(*(lit(float(weight)) for weight in weight_cycle))
        return numbered.withColumn(
            "weight", weights[col("place") % len(weight_cycle)]
        ).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``documents``, which needs a ``source`` column.

    A budget of ``volume`` times the total word count is allocated to sources by weight. Each source
    is capped at ``max_copies`` times its own word count, and any excess is redistributed to the
    others. Sources with no words or no weight get no allocation.

    The result has ``doc_id``, ``source``, ``row_hash``, ``size`` (word count), ``source_size``,
    ``target`` (per source) and ``copies``, and depends only on the rows and ``seed``. Null text has
    zero words, a null source is treated as its own source, and duplicate rows are separate
    documents. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialise(
        documents.select(
            "doc_id",
            "source",
            _row_hash(seed).alias("row_hash"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            partition_salt(),
        )
    )
    sources = weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialise(_allocate_targets(materialise(sources), volume, max_copies))
    expected_copies = _to_decimal(coalesce(try_divide("target", "source_size"), lit(0)))
    running_totals = add_window_columns(
        join_lookup(doc_sizes, targets, ["source"], nulls_match=True).withColumn(
            "expected", expected_copies
        ),
        ["source"],
        ["size", "row_hash", "origin"],
        running={"through": "expected"},
    )
    shifted_total = col("through") + _to_decimal(
        deterministic_uniform("source", lit(seed))
    )
    copies = (floor(shifted_total) - floor(shifted_total - col("expected"))).cast(
        "long"
    )
    return running_totals.select(
        "doc_id",
        "source",
        "row_hash",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents`` using the copy counts from ``plan_mix``, preserving all columns."""
    join_keys = ["row_hash", "id"]
    non_null_id = coalesce("doc_id", lit(0)).alias("id")
    is_hot_key = col("twins") > DUPLICATES_PER_TASK
    plan, metrics = materialise_with_metrics(
        plan_mix(documents, weights, volume, max_copies, seed)
        .groupBy("row_hash", non_null_id)
        .agg(F.sum("copies").alias("copies"), count("*").alias("twins"))
        .filter("copies > 0"),
        crowds=count_if(is_hot_key),
    )
    rows = documents.select(
        struct("*").alias("row"), _row_hash(seed).alias("row_hash"), non_null_id
    )
    duplicate_number = row_number().over(
        Window.partitionBy(*join_keys).orderBy(*join_keys)
    )
    if metrics["crowds"]:
        matched = join_lookup(
            rows.select("*", partition_salt()),
            plan,
            join_keys,
            "inner",
            spread_by="origin",
        )
        matched = materialise(matched)
        # Duplicates get consecutive row numbers, so each remainder occurs exactly once per key.
        hot_rows = add_row_numbers(
            matched.filter(is_hot_key), [*join_keys, "origin"], "twin"
        )
        hot_rows = hot_rows.withColumn("twin", expr("twin % twins + 1"))
        numbered = (
            matched.filter(~is_hot_key)
            .withColumn("twin", duplicate_number)
            .unionByName(hot_rows)
        )
    else:
        numbered = rows.join(plan, join_keys).withColumn("twin", duplicate_number)
    # Duplicate rows are indistinguishable, so distribute their copies evenly among them.
    exploded_copies = expr(
        "explode(array_repeat(0, int((copies + twin - 1) div twins)))"
    )
    return numbered.select("row", exploded_copies).select("row.*")


def _to_decimal(value: Column) -> Column:
    return F.round(value, DECIMAL_PLACES).cast(DECIMAL_TYPE)


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", text_or_empty())


def _allocate_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(weight * scale, cap)``.

    Sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as
    capped gives a candidate scale for the remaining sources. The shared scale is the maximum.
    """
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    with_caps = sources.withColumn("cap", col("source_size") * max_copies)
    running_totals = add_window_columns(
        with_caps.filter("weight > 0"),
        [],
        [col("cap") / col("weight"), "source"],
        running={"caps": "cap", "weights": "CAST(weight AS decimal(28, 15))"},
        overall={"all_weights": "CAST(weight AS decimal(28, 15))"},
    )
    remaining_budget = volume * total_words - expr("caps - cap")
    scale = running_totals.agg(
        F.max(remaining_budget / expr("all_weights - weights + weight"))
    ).first()[0]
    allocation = greatest(col("weight"), lit(0.0)) * (scale or 0.0)
    return with_caps.select(
        "source", "source_size", least(allocation, "cap").alias("target")
    )
