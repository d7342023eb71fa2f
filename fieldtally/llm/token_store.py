"""Storage for tokenised documents as raw token id files, with a minimal perfect hash index for lookup by key.

Directory layout::

    payload/<shard>-<attempt>.bin   raw little-endian 16- or 32-bit token ids, in ascending key order
    index/<part>-<attempt>.npz      a perfect hash function and, per slot, (fingerprint, shard, offset, length)
    manifest.json                   the token id width and the committed files; written last

Each task attempt writes its own file, and the manifest lists only files from attempts that Spark accepted. A lost
executor therefore leaves at most an orphaned file, and a directory without a manifest is not a valid store.
"""

import io
import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64
from tokenizers import Tokenizer, models, pre_tokenizers

from fieldtally import filesystem, shared_files
from fieldtally.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_offsets,
    slices_by_size,
    iter_text_blocks,
)
from fieldtally.llm.chunk_cache import ChunkCache
from fieldtally.llm.frames import BLOCK_BYTES, stage
from fieldtally.llm.hashing import splitmix64, spark_xxhash64
from fieldtally.llm.perfect_hash import PerfectHash

DOCUMENTS_PER_SHARD = 50_000
KEYS_PER_INDEX_PART = 250_000
# Approximate number of token ids read per batch.
IDS_PER_READ = 1 << 20

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"


@dataclass(frozen=True)
class TokenStore:
    """A handle to a persisted token store. File names are None for empty shards and index partitions."""

    folder: str
    id_bytes: int
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        manifest = filesystem.read_text_file(spark, f"{path}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no complete token store.")
        return cls(
            **json.loads(manifest) | {"folder": filesystem.qualify_path(spark, path)}
        )

    def reader(self, cached_parts: int = 64) -> Callable[[int], np.ndarray | None]:
        """Return a function that looks up a key's token ids (None if missing), for data loaders outside Spark.

        Once the key's index partition is cached, a lookup takes three probes and one read, regardless of store size.
        """
        load_index_part = lru_cache(cached_parts)(self._index_part)

        def get_token_ids(key: int) -> np.ndarray | None:
            keys = np.array([key], np.int64)
            matched_keys, entries = load_index_part(
                int(spark_xxhash64(keys)[0]) % len(self.index_files)
            )(keys)
            return (
                self._read_ids(*(entries[name] for name in _LOCATION_COLUMNS))
                if len(matched_keys)
                else None
            )

        return get_token_ids

    def fetch(self, keys_df: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each row with a stored ``doc_id``.

        Token ids are an array or, if ``packed``, a binary value of little-endian 32-bit integers. Null and unknown
        keys produce no row, except for fingerprint false positives (one in 2**32 unknown keys).
        """
        partitioned_df = (
            keys_df.select(col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _index_partition_id(len(self.index_files)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        locations_df = _sort_into_partitions(
            partitioned_df.mapInArrow(self._locate, _LOCATION_SCHEMA),
            len(self.shard_files),
            "shard",
            "offset",
        )
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        return locations_df.mapInArrow(
            lambda batches: self._read(batches, packed), schema
        )

    def _index_part(
        self, part: int
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Load an index partition and return a lookup function that gives the matching keys and their entries."""
        if self.index_files[part] is None:
            return lambda keys: (keys[:0], np.empty(0, _INDEX_ENTRY_DTYPE))
        with shared_files.open_file(f"{self.folder}/{self.index_files[part]}") as file:
            arrays = np.load(io.BytesIO(file.read()))
        perfect_hash = PerfectHash(int(arrays["seed"]), arrays["table"])
        entries = arrays["entries"]

        def find_entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            candidates = entries.take(perfect_hash.slots(keys), mode="clip")
            is_stored = candidates["fingerprint"] == _fingerprints(keys)
            return keys[is_stored], candidates[is_stored]

        return find_entries

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_index_part = lru_cache(maxsize=1)(self._index_part)
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            part_ids = batch["part"].to_numpy()
            for start, end in pairwise(run_offsets(part_ids)):
                matched_keys, entries = load_index_part(part_ids[start])(
                    keys[start:end]
                )
                yield pa.record_batch(
                    {"doc_id": matched_keys}
                    | {name: entries[name].copy() for name in _LOCATION_COLUMNS}
                )

    def _read(
        self, batches: Iterable[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = np.array(self.shard_starts, np.int64)
        for batch in batches:
            for row_slice in slices_by_size(batch["n_tokens"].to_numpy(), IDS_PER_READ):
                keys, shards, offsets, lengths = (
                    batch[name].to_numpy()[row_slice]
                    for name in ("doc_id", *_LOCATION_COLUMNS)
                )
                token_ids = self._read_ids(shards, offsets, lengths)
                bounds = lengths_to_offsets(lengths)
                token_ids = (
                    binary_array(token_ids, 4 * bounds).cast(pa.binary())
                    if packed
                    else list_array(token_ids, bounds)
                )
                yield pa.record_batch(
                    {
                        "doc_id": keys,
                        "start": shard_starts[shards] + offsets,
                        "n_tokens": lengths,
                        "token_ids": token_ids,
                    }
                )

    def _read_ids(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids in the given ranges, coalescing adjacent ranges into one read."""
        bounds = lengths_to_offsets(lengths)
        chunks = []
        for start, end in pairwise(run_offsets(shards, offsets - bounds[:-1])):
            with shared_files.open_file(
                f"{self.folder}/{self.shard_files[shards[start]]}"
            ) as file:
                num_bytes, byte_offset = (
                    self.id_bytes * (bounds[end] - bounds[start]),
                    self.id_bytes * offsets[start],
                )
                chunks.append(file.read_at(num_bytes, byte_offset))
        return np.frombuffer(
            b"".join(chunks), f"<u{self.id_bytes}", count=bounds[-1]
        ).astype("<i4")


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    *,
    end_id: int = 0,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Encode ``text`` with a ``tokenizers`` JSON file, append ``end_id``, and store it by the integer ``doc_id``.

    ``path`` must not exist and must be accessible from all executors. Special tokens are neither added nor recognised,
    and nothing is truncated. A null or empty text is stored as just ``end_id``. Rows with a null key sort first and
    are not indexed. Rows with duplicate keys are all stored, ordered by text hash, and the index points to the
    first. Empty input produces an empty store, and other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    path = filesystem.qualify_path(spark, path)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_bytes = (
        2
        if max(
            end_id, *Tokenizer.from_str(tokenizer_broadcast.value).get_vocab().values()
        )
        < 2**16
        else 4
    )

    num_docs = docs.count()
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-num_docs // documents_per_shard)
    )
    keyed_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    locations_df = stage(
        _sort_into_partitions(keyed_df, num_shards, "doc_id", "text_hash").mapInArrow(
            lambda batches: _write_payload(
                batches, tokenizer_broadcast.value, path, end_id, id_bytes
            ),
            f"{_LOCATION_SCHEMA}, file string",
        )
    )
    shard_stats = {
        row.shard: row
        for row in locations_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("ids"))
        .collect()
    }

    num_index_parts = max(1, -(-num_docs // keys_per_part))
    first_locations_df = (
        locations_df.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    index_files = dict(
        first_locations_df.select(
            "doc_id", "place.*", _index_partition_id(num_index_parts).alias("part")
        )
        .groupBy("part")
        .applyInArrow(
            lambda table: _write_index_part(table, path), "part int, file string"
        )
        .collect()
    )

    ordered_shards = [
        shard_stats.get(shard) for shard in range(max(shard_stats, default=0) + 1)
    ]
    store = TokenStore(
        path,
        id_bytes,
        shard_files=[shard and shard.file for shard in ordered_shards],
        shard_starts=list(
            accumulate(
                (shard.ids if shard else 0 for shard in ordered_shards), initial=0
            )
        ),
        index_files=[index_files.get(part) for part in range(num_index_parts)],
    )
    filesystem.write_text_file(
        spark, f"{path}/manifest.json", json.dumps(asdict(store))
    )
    return store


def _index_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (splitmix64(~keys.view(np.uint64)) >> 32).astype(np.uint32)


def _sort_into_partitions(
    df: DataFrame, num_partitions: int, *sort_cols: str
) -> DataFrame:
    """Sort globally into range partitions. The input partition id breaks ties, so equal keys can span partitions."""
    df = df.withColumn("origin", spark_partition_id())
    return df.repartitionByRange(
        num_partitions, *sort_cols, "origin"
    ).sortWithinPartitions(*sort_cols)


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    # Disable parallelism because each task has one core. Also disable the library's word cache, which outlives
    # its tokenizer and would grow with every task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if isinstance(tokenizer.model, models.BPE):
        tokenizer.model._resize_cache(0)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        batches = batched((text.decode(errors="replace") for text in raw_texts), 1024)
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in batch], pa.list_(pa.int32()))
                for batch in encoded
            ]
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    supports_chunk_cache = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return ChunkCache(encode).encode if supports_chunk_cache else encode


def _write_payload(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    path: str,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    file_name = f"payload/{shard:06}-{uuid.uuid4().hex}.bin"
    encode = _build_encoder(tokenizer_json)
    with shared_files.create_file(f"{path}/{file_name}") as file:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            token_ids = encode(block["text"])
            lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            offsets = file.tell() // id_bytes + lengths_to_offsets(lengths + 1)[:-1]
            file.write(
                np.insert(
                    token_ids.flatten().to_numpy().astype(f"<u{id_bytes}"),
                    lengths.cumsum(),
                    end_id,
                )
            )
            locations = (np.full(len(block), shard, np.int32), offsets, lengths + 1)
            yield pa.record_batch(
                [block["doc_id"], *locations, pa.repeat(file_name, len(block))],
                ["doc_id", *_LOCATION_COLUMNS, "file"],
            )


def _write_index_part(table: pa.Table, path: str) -> pa.Table:
    keys = table["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
    entries[perfect_hash.slots(keys)] = np.rec.fromarrays(
        [_fingerprints(keys), *(table[name] for name in _LOCATION_COLUMNS)],
        _INDEX_ENTRY_DTYPE,
    )
    buffer = io.BytesIO()
    np.savez(buffer, seed=perfect_hash.seed, table=perfect_hash.table, entries=entries)
    file_name = f"index/{table['part'][0].as_py():06}-{uuid.uuid4().hex}.npz"
    with shared_files.create_file(f"{path}/{file_name}") as file:
        file.write(buffer.getvalue())
    return pa.table({"part": table["part"][:1], "file": [file_name]})
