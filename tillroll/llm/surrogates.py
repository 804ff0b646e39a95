"""Pseudonymise personal data with keyed surrogates, using only DataFrame functions.

All mentions of an entity map to the same surrogate across documents and spellings, which preserves
coreference. Distinct entities get distinct surrogates: a candidate is regenerated if it collides
with an assigned surrogate or with an entity in the corpus. Known given names are instead permuted
within their list. Only documents that contain a mention are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tillroll.llm import entities, stand_ins
from tillroll.operators.lookup import join_lookup
from tillroll.workspace import materialise, materialise_with_metrics

# After this many collisions, each further candidate for an entity is one character longer.
FORMAT_PRESERVING_ATTEMPTS = 8

_ENTITY_KEY_COLUMNS = ["kind", "entity"]


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    given_names: Mapping[str, Sequence[str]] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and count the mentions in ``n_replaced``.

    Detects names, e-mail and IPv4 addresses, phone, card, account and social security numbers,
    access keys and assigned secrets. A known given name is replaced by another from its list in
    ``given_names``. Each list must have a single gender and script, at least two names and no
    duplicates. All other values keep their length, script and format, and names keep their gendered
    ending. A surrogate only grows longer when its format has no unused values left.

    The result is deterministic for a given ``key`` and corpus. If no key is given, one is derived
    from the original texts, so reproducing it requires all of them.

    Null texts stay null, texts without mentions are unchanged, and duplicate rows are rewritten
    identically. All other columns are preserved, except an existing ``n_replaced``. Empty input
    produces empty output.
    """
    scanned = materialise(_find_mentions(documents, given_names))
    with_mentions = scanned.filter("n_replaced > 0")
    key = key or _derive_surrogate_key(with_mentions)
    mentions = materialise(
        with_mentions.select(
            "row", "names", posexplode("mentions").alias("place", "mention")
        )
        .withColumn("kind", entities.classify_mention(col("mention"), col("names")))
        .withColumn("entity", entities.normalize_mention(col("mention"), col("kind")))
        .drop("names")
    )
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), key, given_names
    )
    formatted = stand_ins.format_like_mention(
        *map(col, ("mention", "kind", "entity", "surrogate"))
    )
    replacements = (
        join_lookup(mentions, surrogates, _ENTITY_KEY_COLUMNS, "inner")
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("place", formatted.alias("new")))).alias(
                "ordered"
            )
        )
    )
    segments = split("document.text", entities.mention_pattern(col("names")))
    parts = zip_with(
        segments,
        col("ordered.new"),
        lambda text, surrogate: concat_ws("", text, surrogate),
    )
    rewritten = with_mentions.join(replacements, "row").withColumn(
        "document", col("document").withField("text", array_join(parts, ""))
    )
    output_col = (
        col("document").withField("n_replaced", col("n_replaced")).alias("document")
    )
    unchanged = scanned.filter("n_replaced = 0")
    return (
        rewritten.select(output_col)
        .union(unchanged.select(output_col))
        .select("document.*")
    )


def assign_surrogates(
    distinct_entities: DataFrame, key: str, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct pair of ``kind`` and ``entity``."""
    kind, entity = map(col, _ENTITY_KEY_COLUMNS)
    # Given names are permuted cyclically, so they are collision-free by construction.
    assignments, metrics = _materialise_and_count_pending(
        distinct_entities.withColumn(
            "surrogate", stand_ins.substitute_given_name(entity, key, given_names)
        )
    )
    all_names = lit(" ".join(name for names in given_names.values() for name in names))
    reserved = distinct_entities.sparkSession.range(1).select(
        explode(split(lower(all_names), " "))
    )
    used_values = assignments.select(entity.alias("surrogate")).union(reserved)
    assigned = []
    for attempt in count():
        assigned.append(assignments.filter("surrogate IS NOT NULL"))
        if not metrics["waiting"]:
            return reduce(DataFrame.union, assigned)
        used_values = used_values.union(assigned[-1].select("surrogate"))
        pending = assignments.filter("surrogate IS NULL").drop("surrogate")
        pad_length = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
        templates = pending.select(
            *_ENTITY_KEY_COLUMNS,
            stand_ins.keyed_seed(key, kind, entity, lit(attempt)).alias("seed"),
            stand_ins.pad_entity(entity, kind, pad_length).alias("shape"),
        )
        candidates = (
            templates.withColumn(
                "surrogate",
                stand_ins.generate_surrogate(col("shape"), kind, col("seed")),
            )
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY_COLUMNS)).alias("winner"))
        )
        accepted = materialise(candidates).join(used_values, "surrogate", "left_anti")
        assignments, metrics = _materialise_and_count_pending(
            pending.join(
                accepted.select("winner.*", "surrogate"), _ENTITY_KEY_COLUMNS, "left"
            )
        )


def _materialise_and_count_pending(assignments: DataFrame) -> tuple[DataFrame, dict]:
    return materialise_with_metrics(
        assignments, waiting=count_if(col("surrogate").isNull())
    )


def _find_mentions(
    documents: DataFrame, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    text = col("document.text")
    mentions = regexp_extract_all(text, entities.mention_pattern(col("names")), 0)
    return (
        documents.select(struct("*").alias("document"))
        .withColumn("names", entities.extract_name_words(text, given_names))
        .withColumn("mentions", mentions)
        .withColumn("n_replaced", coalesce(array_size("mentions"), lit(0)).cast("long"))
        .withColumn("row", monotonically_increasing_id())
    )


def _derive_surrogate_key(with_mentions: DataFrame) -> str:
    hashes = (
        xxhash64(lit(seed), "document.text").cast("decimal(28, 0)") for seed in (0, 1)
    )
    return "{} {}".format(*with_mentions.agg(*map(F.sum, hashes)).first())
