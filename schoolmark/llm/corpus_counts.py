"""Compute the corpus-wide frequency of each text's keys, such as its shingles.

Exploding the keys, counting them and joining the counts back would shuffle about 50 bytes per key. Instead, texts
are stored in compressed blocks. Each block sends its distinct keys to the shards that own them, and each shard
returns the counts in request order. This shuffles about 5 bytes per key, and hot keys cause no skew because keys
are deduplicated within each block.

Fan-out per block is capped at `MAX_FAN_OUT`. With more shards than that, requests go through a tree of relays, each
of which merges and forwards the requests of several blocks for one key range. This keeps messages large and group
sizes bounded at any scale, at a cost of about 10 more bytes per key. One relay level is enough for petabytes.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from schoolmark.llm.blocks import (
    BLOCK_BYTES,
    iter_blocks,
    checkpoint_blocks,
    deserialize_block,
)
from schoolmark.llm.frames import checkpoint_and_clean_shuffles

KEYS_PER_SHARD = 1 << 20
MAX_FAN_OUT = 1 << 15
MAX_MAGNITUDE = 127

_REQUEST_SCHEMA = "asker long, owner long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, owner long, magnitudes binary"


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to 7-bit log-scale magnitudes, with three steps per doubling. Only a count of 1 maps to 0."""
    return np.minimum(np.ceil(3 * np.log2(counts)), MAX_MAGNITUDE).astype(np.uint8)


def map_with_counts(
    texts: DataFrame,
    extract: Callable[[pa.Array], tuple],
    finalize: Callable[[pa.RecordBatch, tuple, np.ndarray], pa.Table],
    schema: str,
    bytes_per_key: float,
) -> DataFrame:
    """Map blocks of `texts` to checkpointed rows of `schema`. The `content` column must be non-null binary.

    `extract(contents)` returns a named tuple whose `keys` field holds uniformly distributed 64-bit keys, about one per
    `bytes_per_key` bytes. `finalize(rows, extracted, magnitudes)` receives each key's count after `quantize_counts`.

    Equal keys always get equal counts, and counts are never underestimated. About one key in 4,000 collides with
    another and shares its count, because shards compare only 32 bits of each key.
    """
    blocks, n_bytes = checkpoint_blocks(texts, BLOCK_BYTES)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(4 * parallelism, math.ceil(n_bytes / bytes_per_key / KEYS_PER_SHARD))
    n_hops = math.ceil(math.log(n_shards, MAX_FAN_OUT))
    shards_per_hop = [round(n_shards ** (hop / n_hops)) for hop in range(1, n_hops + 1)]

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in iter_blocks(batches):
            yield _build_requests(
                block_id,
                *np.unique(extract(rows["content"]).keys, return_counts=True),
                shards_per_hop
            )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = deserialize_block(block["packed"][0])
        extracted = extract(rows["content"])
        return finalize(
            rows,
            extracted,
            _collect_magnitudes(responses)[
                np.unique(extracted.keys, return_inverse=True)[1]
            ],
        )

    responses = _resolve_requests(
        blocks.mapInArrow(request_counts, _REQUEST_SCHEMA), shards_per_hop
    )
    return checkpoint_and_clean_shuffles(
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(finalize_block, schema)
    )


def _resolve_requests(requests: DataFrame, shards_per_hop: Sequence[int]) -> DataFrame:
    """Return a response for each request. `shards_per_hop` is the number of key ranges at this and each later hop."""

    def aggregate_counts(group: pa.Table) -> pa.Table:
        _, counts, inverse = _merge_counts(group, np.uint32)
        return _build_responses(group, quantize_counts(counts)[inverse])

    def relay_requests(group: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_counts(group, np.uint64)
        return pa.table(
            _build_requests(group["relay"][0].as_py(), keys, counts, shards_per_hop[1:])
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            group, _collect_magnitudes(responses)[_merge_counts(group, np.uint64)[2]]
        )

    if len(shards_per_hop) == 1:
        return requests.groupBy("owner").applyInArrow(
            aggregate_counts, _RESPONSE_SCHEMA
        )
    relays_per_shard = math.ceil(shards_per_hop[-1] / shards_per_hop[0])
    relay_id = F.col("owner") * relays_per_shard + F.pmod(
        F.xxhash64("asker"), relays_per_shard
    )
    relayed = requests.withColumn("relay", relay_id).repartition("relay")
    responses = _resolve_requests(
        relayed.groupBy("relay").applyInArrow(relay_requests, _REQUEST_SCHEMA),
        shards_per_hop[1:],
    )
    return (
        relayed.groupBy("relay")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


def _build_requests(
    requester_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    shards_per_hop: Sequence[int],
) -> pa.RecordBatch:
    """Range-partition sorted, distinct keys into one request per owner. The last hop needs only the low 32 bits."""
    owners, starts = np.unique(
        (keys >> 32) * np.uint64(shards_per_hop[0]) >> 32, return_index=True
    )
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "asker": np.full(len(owners), requester_id),
            "owner": owners.astype(np.int64),
            "keys": to_binary_array(
                keys.astype(np.uint32) if len(shards_per_hop) == 1 else keys, offsets
            ),
            "counts": to_binary_array(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )


def _merge_counts(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index into the distinct keys."""
    keys, counts = (
        get_bytes_and_offsets(requests[name].combine_chunks())[0]
        for name in ("keys", "counts")
    )
    distinct_keys, inverse = np.unique(keys.view(key_type), return_inverse=True)
    return distinct_keys, np.bincount(inverse, counts.view(np.uint32)), inverse


def _build_responses(requests: pa.Table, magnitudes: np.ndarray) -> pa.Table:
    offsets = sizes_to_offsets(pc.binary_length(requests["counts"]).to_numpy() // 4)
    return requests.select(["asker", "owner"]).append_column(
        "magnitudes", to_binary_array(magnitudes, offsets)
    )


def _collect_magnitudes(responses: pa.Table) -> np.ndarray:
    """Return one requester's magnitudes in key order. Keys are range-partitioned, so sorting by owner is enough."""
    return get_bytes_and_offsets(
        responses.sort_by("owner")["magnitudes"].combine_chunks()
    )[0]
