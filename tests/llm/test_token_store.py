import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldtally.llm.corpus import TOKENIZER_FILE, tokenizer_path
from fieldtally.llm.perfect_hash import PerfectHash
from fieldtally.llm.token_store import TokenStore, write_token_store
from tests.compare import collect_records, values
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def make_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 153, 154, 5_000, 200_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size) * 4_096 - 77
    perfect_hash = PerfectHash.build(keys)
    assert (np.sort(perfect_hash.slots(keys)) == np.arange(size)).all()
    assert 8 * perfect_hash.table.nbytes < 4 * size + 1_500


def test_hash_function_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1]))


def test_store_writes_all_rows_in_key_order_and_supports_key_lookup(spark, tmp_path):
    encode = make_encoder(TOKENIZER_FILE)
    store_dir = tmp_path / "it's 5% a store"
    rows = [
        *make_edge_case_rows(),
        *((3 * index, prose(index, 20)) for index in range(60)),
        (1, "a <|endoftext|>  it's\n\n b"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "shard", "offset", "origin", "text_hash"
    )
    write_token_store(
        docs, tokenizer_path(TOKENIZER_FILE), str(store_dir), keys_per_part=4
    )
    (store_dir / "payload" / "000000-of-a-lost-executor.bin").write_bytes(b"half")

    store = TokenStore.open(spark, str(store_dir))
    get_token_ids = store.reader()
    token_stream = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name in store.shard_files if name]
    ).tolist()
    assert len(token_stream) == sum(len(encode(text)) + 1 for _, text in rows)
    fetched = collect_records(
        store.fetch(docs.select("doc_id").union(spark.range(1_000, 3_000)))
    )
    assert sorted(row["doc_id"] for row in fetched) == sorted(
        key for key, _ in rows if key is not None
    )
    token_counts = [(key, len(encode(text)) + 1) for key, text in rows]
    for row in fetched:
        assert row["token_ids"] in [
            [*encode(text), 0] for key, text in rows if key == row["doc_id"]
        ]
        assert row["start"] == sum(
            count for key, count in token_counts if key is None or key < row["doc_id"]
        )
        assert (
            row["token_ids"]
            == token_stream[row["start"] : row["start"] + row["n_tokens"]]
        )
        assert row["token_ids"] == get_token_ids(row["doc_id"]).tolist()
    assert get_token_ids(2) is None


def test_uint32_token_ids_with_non_chunkable_tokenizer(spark, tmp_path):
    docs = documents(spark, [(1, "It's  A Small world.")])
    tokenizer_file = "word_bpe_49k.json"
    store = write_token_store(
        docs, tokenizer_path(tokenizer_file), str(tmp_path / "store"), end_id=70_000
    )
    expected = np.array(
        [*make_encoder(tokenizer_file)("It's  A Small world."), 70_000], "<u4"
    ).tobytes()
    assert (store.id_bytes, values(store.fetch(docs, packed=True), "token_ids")) == (
        4,
        [expected],
    )


def test_allows_empty_store_and_rejects_existing_or_incomplete_directories(
    spark, tmp_path
):
    write_args = (
        documents(spark, []),
        tokenizer_path(TOKENIZER_FILE),
        str(tmp_path / "store"),
    )
    store = write_token_store(*write_args)
    assert (
        store.reader()(1) is None
        and collect_records(store.fetch(documents(spark, [(1, "")]))) == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
