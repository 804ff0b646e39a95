"""Pre-filter a large table by id to reduce the shuffle in a selective join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from tillroll.llm.batches import prepare_workers

BITS_PER_ID = 32
MAX_BITS = 1 << 28


def bloom_filter_predicate(ids_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that is true for every ``doc_id`` in ``ids_df``.

    ``ids_df`` should be materialised. The filter is capped at 32 MiB; beyond that, more ids raise
    the false positive rate but never cause false negatives.
    """
    spark = ids_df.sparkSession
    n_words = min(ids_df.count() * BITS_PER_ID, MAX_BITS) // 64 + 1
    bit_index = pmod(xxhash64("doc_id"), lit(64 * n_words))
    bits_by_word = ids_df.select(bit_index.alias("bit")).groupBy(expr("bit div 64"))
    word_indices, masks = (
        bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = spark.sparkContext.broadcast(bitmap)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word_index] >> bit_offset & 1 == 1)

    prepare_workers(spark)
    return arrow_udf(is_set, "boolean").asNondeterministic()(bit_index)
