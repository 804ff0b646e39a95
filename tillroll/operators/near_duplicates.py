"""Find texts within an edit distance of one, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillroll.operators.lookup import join_lookup
from tillroll.operators.many_to_many import join_many_to_many
from tillroll.workspace import materialise


def find_pairs_within_one_edit(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return pairs of rows in the same group whose ``text`` differs by at most one edit.

    ``rows`` must have a unique ``id`` and no nulls in ``text`` or ``group_cols``. Each pair appears
    once, as the row with the smaller id, the other row in the struct ``other``, and their
    ``edit_distance``.
    """
    join_keys = [*group_cols, "text"]
    similar_texts = materialise(_find_similar_texts(rows, group_cols))
    left = join_lookup(rows, similar_texts, join_keys, "inner", spread_by="id")
    right = rows.select(
        *group_cols, col("text").alias("other_text"), struct("*").alias("other")
    )
    pairs = join_many_to_many(left, right, [*group_cols, "other_text"])
    return pairs.filter("id < other.id").select(*rows.columns, "other", "edit_distance")


def _find_similar_texts(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair each distinct text with those one edit away, and with itself if it is duplicated.

    Two texts differ by a substitution if deleting the same position from both makes them equal, and
    by an insertion if deleting a character from one gives the other. Joining on these deletion
    variants therefore yields only true matches. The variants are shuffled as hashes.
    """
    distinct_texts = materialise(
        rows.groupBy(*group_cols, "text").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )

    def hash_variant(position: str, text: str) -> str:
        return f"xxhash64({', '.join([*group_cols, position, text])})"

    def hash_deletions(position: str) -> str:
        variant = "overlay(text PLACING '' FROM at FOR 1)"
        return f"transform(sequence(1, length(text)), at -> {hash_variant(position, variant)})"

    substitution_hashes = hash_deletions("at")
    text_hash = hash_variant("0", "text")
    left_variants = distinct_texts.selectExpr(
        "id", f"explode({substitution_hashes} || array({text_hash})) AS form"
    )
    right_variants = distinct_texts.selectExpr(
        "id AS other_id",
        f"explode({substitution_hashes} || {hash_deletions('0')}) AS form",
    )
    # Spark estimates one variant per text, so without the hint it might broadcast the variants.
    candidate_pairs = (
        left_variants.join(right_variants.hint("merge"), "form")
        .filter("id <> other_id")
        .selectExpr("stack(2, id, other_id, other_id, id) AS (id, other_id)")
        .distinct()
    )
    other_texts = distinct_texts.selectExpr(
        *group_cols, "id AS other_id", "text AS other_text"
    )
    one_edit_pairs = (
        candidate_pairs.join(distinct_texts, "id")
        .join(other_texts, ["other_id", *group_cols])
        .filter("levenshtein(text, other_text, 1) = 1")
        .selectExpr(*group_cols, "text", "other_text", "1 AS edit_distance")
    )
    duplicates = distinct_texts.filter("copies > 1")
    return one_edit_pairs.union(
        duplicates.selectExpr(*group_cols, "text", "text AS other_text", "0")
    )
