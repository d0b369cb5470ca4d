"""Write a corpus as raw token ids and fetch documents by key using a perfect hash index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from feverline.errors import UnsafeOutputError
from feverline.llm.arrays import lengths_to_offsets, chunk_by_size, find_runs
from feverline.llm.documents import select_texts, binary_array, document_id, chunk_texts
from feverline.llm.token_files import ENTRY, TokenFiles
from feverline.llm.tokenizing import ENCODING_BYTES, Encoder, share_encoder
from feverline.sources import files

_CATALOG_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"
_IDS_PER_READ = 1 << 21


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_documents: int = 25_000,
    index_keys: int = 250_000,
) -> TokenFiles:
    """Tokenize each text, append `end_id`, and store the token ids in ascending `doc_id` order.

    Each task writes a shard of about `shard_documents` documents or an index partition of about
    `index_keys` keys. Null or empty text is stored as just `end_id`. Rows with a null id are
    dropped, and duplicate ids keep the first text in byte order. Empty input produces an empty
    store. `folder` must be new or empty, and accessible from every executor.
    """
    spark = documents.sparkSession
    if files.list_directory(spark, folder):
        raise UnsafeOutputError(f"{folder} is not empty")
    get_encoder = share_encoder(tokenizer_path)
    id_type = "<u2" if max(get_encoder().largest_id, end_id) < 2**16 else "<u4"
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    num_rows = texts.count()
    num_shards = max(
        math.ceil(num_rows / shard_documents), spark.sparkContext.defaultParallelism
    )
    store = TokenFiles(
        files.folder_uri(spark, folder), id_type, num_rows // index_keys + 1
    )

    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    locations = sorted_texts.mapInArrow(
        partial(_write_shard, store, get_encoder, end_id), _CATALOG_SCHEMA
    )
    locations.write.parquet(f"{folder}/catalog")
    catalog = _read_catalog(spark, folder)
    _write_index(store, catalog)

    shard_sizes = dict(catalog.groupBy("shard").agg(F.sum("length")).collect())
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    )
    store = replace(store, shard_starts=tuple(shard_starts.tolist()))
    store.write_manifest()
    return store


def read_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `doc_id` of every document in a store."""
    return _read_catalog(spark, folder).select("doc_id")


def fetch_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Look up each `doc_id` in the store's index and read the document from its shard.

    `start` is the document's global token offset, and `ids` holds its `n_tokens` token ids as
    little-endian 32-bit integers. Duplicate keys produce duplicate rows; null or unknown keys are
    dropped.
    """
    store = TokenFiles.open(files.folder_uri(keys.sparkSession, folder))
    return (
        keys.select(document_id())
        .dropna()
        .select("doc_id", *_index_columns(store))
        .hint("rebalance", "part")
        .sortWithinPartitions("part")
        .mapInArrow(partial(_lookup_locations, store), _CATALOG_SCHEMA)
        .repartitionById(len(store.shard_starts) - 1, "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_documents, store),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")


def _index_columns(store: TokenFiles) -> list[Column]:
    fingerprint = xxhash64("doc_id")
    return [
        fingerprint.alias("fingerprint"),
        pmod(fingerprint, store.index_parts).alias("part"),
    ]


def _write_shard(
    store: TokenFiles,
    encoder: Callable[[], Encoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    last_key = None
    with store.writing_shard(shard) as file:
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            run_starts, _ = find_runs(keys)
            batch, last_key = (
                batch.take(run_starts[keys[run_starts] != last_key]),
                keys[-1],
            )
            for chunk in chunk_texts(batch["text"], ENCODING_BYTES):
                ids, offsets = encoder().encode(batch["text"][chunk])
                file.write(
                    np.insert(ids.astype(store.id_type), offsets[1:], end_id).tobytes()
                )
                lengths = (np.diff(offsets) + 1).astype(np.int32)
                offsets = tokens_written + lengths_to_offsets(lengths)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    [
                        batch["doc_id"][chunk],
                        np.full_like(lengths, shard),
                        offsets[:-1],
                        lengths,
                    ],
                    ["doc_id", "shard", "offset", "length"],
                )


def _write_index(store: TokenFiles, catalog: DataFrame) -> None:
    def write_partition(partition: pa.Table, locations: pa.Table) -> pa.Table:
        entries = np.rec.fromarrays(
            [locations[name].to_numpy() for name in ENTRY.names], ENTRY
        )
        store.write_index(partition["part"][0].as_py(), entries)
        return partition

    partitions = (
        catalog.sparkSession.range(store.index_parts).toDF("part").groupBy("part")
    )
    locations = catalog.select("*", *_index_columns(store)).groupBy("part")
    partitions.cogroup(locations).applyInArrow(write_partition, "part bigint").collect()


def _lookup_locations(
    store: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count in zip(*find_runs(batch["part"].to_numpy())):
            keys = batch.slice(start, count)
            found, entries = store.look_up(
                keys["part"][0].as_py(), keys["fingerprint"].to_numpy()
            )
            locations = {
                name: entries[name][found] for name in ("shard", "offset", "length")
            }
            yield pa.record_batch({"doc_id": keys["doc_id"].filter(found), **locations})


def _read_documents(
    store: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read documents from sorted locations, coalescing adjacent ranges into a single read."""
    shard_starts = np.array(store.shard_starts)
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), _IDS_PER_READ):
            keys, shards, offsets, lengths = (
                column.to_numpy() for column in batch[chunk].columns
            )
            boundaries = lengths_to_offsets(lengths)
            id_blocks = [
                store.read_ids(
                    shards[start],
                    offsets[start],
                    boundaries[start + count] - boundaries[start],
                )
                for start, count in zip(*find_runs(shards, offsets - boundaries[:-1]))
            ]
            ids = binary_array(np.concatenate(id_blocks, dtype="<u4"), 4 * boundaries)
            yield pa.record_batch(
                [keys, shard_starts[shards] + offsets, np.diff(boundaries), ids],
                ["doc_id", "start", "n_tokens", "ids"],
            )
