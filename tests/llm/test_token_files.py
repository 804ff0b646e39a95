"""Round-trip tests for token files, with token IDs checked against the reference tokenizer."""

import json
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_rows,
    documents,
    read_parquet_rows,
    skewed_documents,
)
from tests.support import collect_sorted_rows
from tests.support import settings as session_settings
from tillroll.llm import queries, simple8b
from tillroll.llm.corpus import get_tokenizer_path
from tillroll.llm.token_files import Shard, read_token_files, write_token_files
from tillroll.llm.tokenizing import TextEncoder

BYTE_LEVEL_TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_pair(request) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for row in sorted_rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, offset, token_ids in zip(sorted_rows, offsets, ids)
    ]


RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8)


@settings(deadline=None, database=None)
@given(RUNS_STRATEGY, st.data())
def test_simple8b_round_trips_any_slice(runs, data):
    values = np.array(
        [(1 << bits) - 1 for bits, count in runs for _ in range(count)], np.uint64
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    packed = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(packed, 0, len(values)), values)
    assert np.array_equal(simple8b.unpack(packed, start, stop), values[start:stop])


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    slots = simple8b.SLOTS[selector]
    bits = simple8b.BITS[selector]
    (word,) = simple8b.pack(np.full(slots, (1 << bits) // 2, np.uint64)).words
    assert word >> 60 == selector


def test_only_oversized_values_are_escaped():
    values = [2**60 - 2, 2**60 - 1, 2**64 - 1]
    assert simple8b.pack(np.array(values, np.uint64)).escapes.tolist() == values[1:]


TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　aB1.é語😀",
    "  ",
    "'s",
    "'",
    "<|endoftext|>",
    "the",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_pair, texts):
    tokenizer, encoder = tokenizer_pair
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def assert_matches_full_text_encoding(
    encoder: TextEncoder, tokenizer_json: str, texts: list[bytes]
) -> None:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids, offsets = encoder.encode(pa.array(texts))
    decoded_texts = (text.decode(errors="replace") for text in texts)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded_texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    tokenizer_json = Path(BYTE_LEVEL_TOKENIZER_PATH).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    encoder._tokenizer = spy = Mock(wraps=encoder._tokenizer)
    words = [f"wörd{i}" for i in range(10_000)]
    assert_matches_full_text_encoding(
        encoder, tokenizer_json, [" ".join(words).encode()]
    )
    input_count = sum(
        len(call.args[0]) for call in spy.encode_batch_fast.call_args_list
    )
    assert 0 < input_count < len(words) / 50


@pytest.mark.parametrize(
    "change",
    [
        lambda config: None,
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config["added_tokens"][0].update(single_word=True),
        lambda config: config["added_tokens"][0].update(content="é"),
        lambda config: config["model"]["vocab"].pop("Ā"),
    ],
    ids=[
        "plain",
        "token takes spaces",
        "token is a word",
        "wide token",
        "no zero byte",
    ],
)
def test_concatenating_words_preserves_token_ids(change):
    config = json.loads(Path(BYTE_LEVEL_TOKENIZER_PATH).read_text("utf-8"))
    change(config)
    tokenizer_json = json.dumps(config)
    # The invalid UTF-8 is synthetic test data.
    texts = [
        b"a\xc3",
        b"\xa9 b\xff c \xe2\x80 d ",
        b" it",
        b"'s\n",
        b"\nx\0y \xc3\xa9 z",
        b"",
    ]
    texts += [b"one  <|endoftext|> two<|endoftext|>", b"three <|endof", b"text|> four"]
    assert_matches_full_text_encoding(
        TextEncoder(tokenizer_json), tokenizer_json, texts
    )


@pytest.mark.parametrize("rows", [edge_case_rows(900_000), []], ids=["awkward", "none"])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, rows):
    output_dir = str(tmp_path / "token files é")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), output_dir, BYTE_LEVEL_TOKENIZER_PATH, shard_ids=100
        )
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected_rows(
        rows
    )


@pytest.mark.parametrize("crowd_id", [1_000, None])
def test_skewed_documents_are_written_by_multiple_tasks(
    spark, tmp_path, as_if_large, crowd_id
):
    skewed_df = skewed_documents(spark, 2_400, crowd_id)
    write_token_files(skewed_df, str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        collect_sorted_rows(skewed_df)
    )
    shards = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert max(shard.documents for shard in shards) < 600


def test_reads_only_valid_shards_listed_in_manifest(spark, tmp_path):
    rows = [(1, "one"), (2, "and two")]
    write_token_files(documents(spark, rows), str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH)
    content = next(tmp_path.glob("*.s8b")).read_bytes()
    (tmp_path / "left-by-a-lost-task.s8b").write_bytes(content)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        rows
    )
    assert Shard.parse(content).ids(1, 2).tobytes() == expected_rows(rows)[1][3]
    with pytest.raises(ValueError, match="damaged"):
        Shard.parse(content[:-9] + b"?" + content[-8:])
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(tmp_path), BYTE_LEVEL_TOKENIZER_PATH
        )


def test_token_export_returns_metadata_and_checksums_of_stored_documents(
    spark, tiny_tables
):
    expected = expected_rows(
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(tiny_tables)]
    )
    actual = collect_sorted_rows(queries.token_export(spark, tiny_tables))
    assert actual == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
