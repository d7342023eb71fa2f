import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import bpe
from fieldtally.llm.chunk_cache import ChunkCache
from fieldtally.llm.corpus import RANKS_FILE, tokenizer_path
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.brute_force import make_tiktoken_encoding
from tests.llm.checks import assert_all_rows_preserved
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　aZé漢あ😀1²'.́",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoding(tokenizer_path(RANKS_FILE)).encode_ordinary


@pytest.fixture(scope="module")
def small_cache(vocabulary) -> ChunkCache:
    return ChunkCache(bpe.BpeCodec(vocabulary).encode, max_bytes=2_000)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rows = [*make_edge_case_rows(), (1, prose(1)), (2, "x " + "a" * 100_001)]
    docs = add_conflicting_columns(documents(spark, rows), "token_ids", "Decoded")
    result = collect_records(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert_all_rows_preserved(result, rows)
    for row in result:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_chunk_cache_preserves_token_ids(small_cache, expected_ids, texts):
    assert small_cache.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(3))
def test_windowing_and_tie_breaking_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = rng.sample(
        [
            bytes(letters)
            for size in (2, 3, 4)
            for letters in product(b"ab", repeat=size)
        ],
        20,
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *merged_tokens]
        )
    }
    words = ["".join(rng.choices("ab", k=size)) for size in (*range(1, 20), 90)] + [
        "b" + "a" * 70,
        "ab" * 40,
    ]
    actual = bpe.BpeCodec(bpe.Vocabulary.from_ranks(ranks), window_bytes=10).encode(
        pa.array(words).cast(pa.large_binary())
    )
    assert actual.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, words)
    )


def test_decode_handles_null_lists_and_unknown_ids(spark, vocabulary, expected_ids):
    partial_char_ids = expected_ids("🦤")[:1]
    token_id_lists = [None, [], [10**6], [5, None], partial_char_ids]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "id int, token_ids array<int>"
    ).coalesce(1)
    *other_results, partial_bytes = (
        decoded for _, decoded in values(bpe.decode(df, vocabulary), "id", "decoded")
    )
    assert other_results == [b"", b"", None, None]
    assert partial_bytes and "🦤".encode()[:-1].startswith(partial_bytes)


def test_encode_handles_empty_input_and_does_not_shuffle(spark, vocabulary):
    encoded = bpe.encode(documents(spark, []), vocabulary, round_trip=True)
    assert collect_records(encoded) == [] and "Exchange" not in get_physical_plan(
        encoded
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
