"""Compute exact item co-occurrence counts, even when some baskets are very large.

Pair generation is quadratic in basket size, so baskets are handled according to their size:

- The few largest are never expanded into pairs. Each item has a bitmask of those that contain it,
  and the number of bits shared by an itemset's items is added to its support count.
- Other large baskets are split into chunks, and the chunk pairs are distributed across all tasks.
- Each remaining basket is collected into one short array.

Items below the minimum support are removed from every basket first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    struct,
)

from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.operators.ordered import add_row_numbers
from tillroll.operators.picking import top_per_group
from tillroll.operators.tables import union_by_name
from tillroll.workspace import materialise, materialise_with_metrics, get_parallelism

ITEMS_PER_CHUNK = 200
MAX_MASKED_BASKETS = 10


@dataclass(frozen=True)
class _Baskets:
    """Frequent ``items`` with their bitmasks, and their rows in unmasked baskets (``members``)."""

    items: DataFrame
    members: DataFrame
    total: int
    masked: int
    any_chunked: bool


def find_top_cooccurring_items(
    basket_items: DataFrame, count: int, min_baskets: int
) -> DataFrame:
    """Return each item's top ``count`` partners by shared baskets; ties go to the smaller partner.

    ``basket_items`` has distinct ``basket`` and ``item`` rows, and is read several times. Returns
    ``item``, ``position``, ``partner``, ``basket_count``, ``confidence`` and ``lift``.
    """
    baskets = _split_baskets_by_size(basket_items, min_baskets, MAX_MASKED_BASKETS)
    pairs = _generate_pairs(
        _chunk_members(baskets.members), baskets.any_chunked
    ).selectExpr(
        "one.item",
        "other.item AS partner",
        "bit_count(one.mask & other.mask) AS masked",
    )
    pair_counts = (
        pairs.groupBy("item", "partner", "masked")
        .agg(expr("count(*) + masked AS basket_count"))
        .filter(col("basket_count") >= min_baskets)
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)", "basket_count"
        )
    )
    if baskets.masked >= min_baskets:
        combined = pair_counts.unionByName(
            _find_cooccurrences_by_mask(baskets, count, min_baskets)
        )
        pair_counts = combined.groupBy("item", "partner").agg(
            F.max("basket_count").alias("basket_count")
        )
    top_pairs = materialise(
        top_per_group(pair_counts, ["item"], [desc("basket_count"), "partner"], count)
    )

    support_lookups = [
        Lookup(
            baskets.items.selectExpr(f"item AS {side}", f"baskets AS {side}_baskets"),
            [side],
        )
        for side in ("item", "partner")
    ]
    return join_lookups(top_pairs, support_lookups).selectExpr(
        "item",
        "position",
        "partner",
        "basket_count",
        "basket_count / item_baskets AS confidence",
        f"basket_count / item_baskets * {baskets.total} / partner_baskets AS lift",
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all sets of two or more ``items`` whose ``basket_count`` is at least ``min_baskets``.

    Items are sorted ascending, and itemsets grow by one item per iteration. For each frequent
    prefix, a basket retains the items that extend it to a frequent itemset, since only pairs of
    those can form a longer one. Fewer than ``min_baskets`` baskets are masked, so every frequent
    itemset appears in at least one unmasked basket.
    """
    baskets = _split_baskets_by_size(
        basket_items, min_baskets, min(MAX_MASKED_BASKETS, min_baskets - 1)
    )
    members, levels = baskets.members, []
    while True:
        chunks = materialise(_chunk_members(members))
        candidates = _generate_pairs(chunks, baskets.any_chunked).selectExpr(
            "basket",
            "chunks",
            "array_append(prefix, one.item) AS prefix",
            "other.item",
            "one.mask & other.mask AS mask",
        )
        supports = candidates.groupBy("prefix", "item", "mask").agg(
            expr("count(*) + bit_count(mask) AS basket_count")
        )
        frequent, metrics = materialise_with_metrics(
            supports.filter(col("basket_count") >= min_baskets).drop("mask"),
            sets=F.count("*"),
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] < len(levels) + 2:
            return union_by_name(levels).selectExpr(
                "array_append(prefix, item) AS items", "basket_count"
            )
        members = join_lookup(
            candidates, frequent, ["prefix", "item"], "left_semi", spread_by="basket"
        )


def _split_baskets_by_size(
    basket_items: DataFrame, min_baskets: int, max_masked: int
) -> _Baskets:
    is_large = col("count") > ITEMS_PER_CHUNK
    sizes, metrics = materialise_with_metrics(
        basket_items.groupBy("basket").count(),
        total=F.count("*"),
        wide=count_if(is_large),
    )
    annotated = basket_items.selectExpr("*", "0 AS bit", "1L AS chunks")
    if metrics["wide"]:
        large_baskets = add_row_numbers(
            sizes.filter(is_large), [desc("count"), "basket"], "place", start=0
        )
        annotated = materialise(
            join_lookup(basket_items, large_baskets, ["basket"]).selectExpr(
                *basket_items.columns,
                f"if(place < {max_masked}, shiftleft(1, int(place)), 0) AS bit",
                f"coalesce(ceil(count / {ITEMS_PER_CHUNK}), 1) AS chunks",
            )
        )
    items = materialise(
        annotated.groupBy("item")
        .agg(F.count("*").alias("baskets"), bit_or("bit").alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    members = join_lookup(
        annotated.filter("bit = 0"), items, ["item"], "inner"
    ).selectExpr(
        "basket", "chunks", "slice(array(item), 1, 0) AS prefix", "item", "mask"
    )
    num_masked = min(metrics["wide"], max_masked)
    return _Baskets(
        items, members, metrics["total"], num_masked, metrics["wide"] > num_masked
    )


def _chunk_members(members: DataFrame) -> DataFrame:
    """Collect members by basket and prefix into arrays of up to roughly ``ITEMS_PER_CHUNK``."""
    chunk = expr("pmod(xxhash64(item), chunks) AS chunk")
    return (
        members.groupBy("basket", "prefix", "chunks", chunk)
        .agg(collect_list(struct("item", "mask")).alias("members"))
        .filter("chunks > 1 OR size(members) > 1")
    )


def _generate_pairs(chunks: DataFrame, any_chunked: bool) -> DataFrame:
    """Generate member pairs (``one``, ``other``) per basket and prefix, smaller item first."""
    blocks = chunks.filter("chunks = 1").selectExpr(
        "*", "chunk AS other_chunk", "members AS others"
    )
    if any_chunked:
        left = chunks.filter("chunks > 1")
        right = left.selectExpr(
            "basket", "prefix", "chunk AS other_chunk", "members AS others"
        )
        num_partitions = get_parallelism(chunks.sparkSession)
        chunk_pairs = left.join(right, ["basket", "prefix"]).repartition(
            num_partitions, "basket", "prefix", "chunk", "other_chunk"
        )
        blocks = blocks.unionByName(chunk_pairs)
    return (
        blocks.selectExpr(
            "basket", "prefix", "chunks", "others", "explode(members) AS one"
        )
        .selectExpr("basket", "prefix", "chunks", "one", "explode(others) AS other")
        .filter("one.item < other.item")
    )


def _find_cooccurrences_by_mask(
    baskets: _Baskets, count: int, min_baskets: int
) -> DataFrame:
    """Return each item's top partners from masked baskets alone, as they may co-occur nowhere else.

    Items with the same mask have the same partners, and only the first few items of each mask can
    rank among any item's top partners. The comparison therefore runs between masks, of which there
    are at most 2**MAX_MASKED_BASKETS.
    """
    eligible_items = baskets.items.filter(f"bit_count(mask) >= {min_baskets}")
    bits = expr(
        f"explode(filter(sequence(0, {baskets.masked - 1}), n -> getbit(mask, n) = 1))"
    )
    masks = eligible_items.select("mask").distinct().withColumn("bit", bits)
    candidates = top_per_group(eligible_items, ["mask"], ["item"], count + 1).select(
        bits.alias("bit"),
        col("mask").alias("partner_mask"),
        col("item").alias("partner"),
    )
    overlaps = (
        masks.join(broadcast(candidates), "bit")
        .selectExpr(
            "mask", "partner", "bigint(bit_count(mask & partner_mask)) AS basket_count"
        )
        .filter(col("basket_count") >= min_baskets)
        .distinct()
    )
    top_partners = top_per_group(
        overlaps, ["mask"], [desc("basket_count"), "partner"], count + 1
    )
    pairs = eligible_items.join(broadcast(top_partners), "mask").filter(
        "item <> partner"
    )
    return pairs.select("item", "partner", "basket_count")
