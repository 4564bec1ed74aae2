"""Find candidate duplicate keys in a corpus with a count-min sketch (Cormode and Muthukrishnan, 2005).

A fixed-size sketch saturates as the corpus grows, until it reports every key as a duplicate. Here the width scales
with the corpus, so the sketch is never broadcast or collected. Each block of texts builds its own sparse sketch and
delta-encodes the non-zero counters, at two to four bytes each. Each task sums one shard of all these sketches and
reports back to every block which of its counters are saturated. Counters saturate at two and are sent once per
block, so hot keys cause no skew.

When there are so many shards that a block would have barely one counter per shard, sketches are merged by tree
aggregation: a relay sums a wide counter range over several blocks and forwards the result as if it were one block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    group_bounds,
    sizes_to_offsets,
)
from schoolmark.llm.blocks import (
    BLOCK_BYTES,
    iter_blocks,
    checkpoint_blocks,
    deserialize_block,
)
from schoolmark.llm.frames import checkpoint_and_clean_shuffles
from schoolmark.llm.words import GOLDEN_RATIO, mix64


@dataclass(frozen=True)
class SketchConfig:
    """Settings for a sketch of `depth` rows, each with `counters_per_byte` counters per byte of text.

    These two affect only the false positive rate. `shard_counters` and `block_bytes` bound task memory, and
    `max_fan_out` limits the number of shards a sketch is split into per hop.
    """

    depth: int = 2
    counters_per_byte: float = 2.5
    shard_counters: int = 1 << 25
    block_bytes: int = BLOCK_BYTES
    max_fan_out: int = 1 << 15


DEFAULT_SKETCH_CONFIG = SketchConfig()

_SKETCH_SCHEMA = "sender long, shard long, n_counters long, counters binary"
_RESPONSE_SCHEMA = "sender long, shard long, n_counters long, is_full binary"


def map_with_estimates(
    texts: DataFrame,
    extract: Callable[[pa.Array], tuple],
    finalize: Callable[[pa.RecordBatch, tuple, np.ndarray], pa.Table],
    schema: str,
    config: SketchConfig = DEFAULT_SKETCH_CONFIG,
) -> DataFrame:
    """Map blocks of `texts` to rows of `schema`. The `content` column must be non-null binary.

    `extract(contents)` returns a named tuple with 64-bit `keys`. `finalize(rows, extracted, repeated)` receives a
    mask of the keys whose estimated corpus-wide count exceeds one. Counts are never underestimated.
    """
    blocks, n_bytes = checkpoint_blocks(texts, config.block_bytes)
    width = max(1, math.ceil(n_bytes * config.counters_per_byte))
    n_shards = math.ceil(config.depth * width / config.shard_counters)
    n_hops = max(1, math.ceil(math.log(n_shards, config.max_fan_out)))
    shard_sizes = [
        config.shard_counters * math.ceil(n_shards ** (1 / n_hops)) ** hop
        for hop in reversed(range(n_hops))
    ]

    def sketch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in iter_blocks(batches):
            counter_indices = get_counter_indices(
                extract(rows["content"]).keys, config.depth, width
            )
            yield _shard_sketch(
                block_id,
                *np.unique(counter_indices, return_counts=True),
                shard_sizes[0]
            )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = deserialize_block(block["packed"][0])
        extracted = extract(rows["content"])
        is_saturated = _decode_responses(responses)
        _, inverse = np.unique(
            get_counter_indices(extracted.keys, config.depth, width),
            return_inverse=True,
        )
        return finalize(
            rows, extracted, is_saturated[inverse].reshape(config.depth, -1).all(axis=0)
        )

    responses = checkpoint_and_clean_shuffles(
        _resolve_sketch_shards(
            blocks.mapInArrow(sketch_blocks, _SKETCH_SCHEMA), shard_sizes
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(finalize_block, schema)
    )


def get_counter_indices(keys: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Return each key's counter index for every sketch row. Indices are flat, in row-major order."""
    rows = np.arange(depth, dtype=np.uint64)[:, None]
    return (
        mix64(keys + rows * GOLDEN_RATIO) % np.uint64(width) + rows * np.uint64(width)
    ).view(np.int64)


def _resolve_sketch_shards(
    sketches: DataFrame, shard_sizes: Sequence[int]
) -> DataFrame:
    """Return a response per sketch fragment. `shard_sizes` is the counters per shard at this and each later hop."""

    def merge_shard(fragments: pa.Table) -> pa.Table:
        positions, counts = _decode_counters(fragments)
        merged = np.zeros(shard_sizes[0], np.uint8)
        sorted_positions = np.sort(positions)
        merged[positions] = counts
        merged[sorted_positions[1:][sorted_positions[1:] == sorted_positions[:-1]]] = 2
        return _build_responses(fragments, merged[positions] > 1)

    def relay_sketches(fragments: pa.Table) -> pa.Table:
        positions, counts = _decode_counters(fragments)
        counter_indices, inverse = np.unique(
            fragments["shard"][0].as_py() * shard_sizes[0] + positions,
            return_inverse=True,
        )
        return pa.table(
            _shard_sketch(
                fragments["relay"][0].as_py(),
                counter_indices,
                np.bincount(inverse, counts),
                shard_sizes[1],
            )
        )

    def relay_responses(fragments: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            fragments,
            _decode_responses(responses)[
                np.unique(_decode_counters(fragments)[0], return_inverse=True)[1]
            ],
        )

    if len(shard_sizes) == 1:
        return sketches.groupBy("shard").applyInArrow(merge_shard, _RESPONSE_SCHEMA)
    relays_per_shard = shard_sizes[0] // shard_sizes[-1]
    relay_id = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("sender"), relays_per_shard
    )
    relayed = sketches.withColumn("relay", relay_id).repartition("relay")
    responses = _resolve_sketch_shards(
        relayed.groupBy("relay").applyInArrow(relay_sketches, _SKETCH_SCHEMA),
        shard_sizes[1:],
    )
    return (
        relayed.groupBy("relay")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


def _shard_sketch(
    sender_id: int, counter_indices: np.ndarray, counts: np.ndarray, shard_size: int
) -> pa.RecordBatch:
    """Split a sketch into one fragment per shard. Each counter is encoded as an index delta and a count > 1 bit."""
    shard_ids, positions = np.divmod(counter_indices, shard_size)
    bounds = np.array(group_bounds(shard_ids))
    deltas = np.diff(positions, prepend=0)
    deltas[bounds[:-1]] = positions[bounds[:-1]]
    encoded, offsets = _to_varints(2 * deltas + (counts > 1))
    return pa.record_batch(
        {
            "sender": np.full(len(bounds) - 1, sender_id),
            "shard": shard_ids[bounds[:-1]],
            "n_counters": np.diff(bounds),
            "counters": to_binary_array(encoded, offsets[bounds]),
        }
    )


def _decode_counters(fragments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode sketch fragments into shard-relative counter positions and counter values."""
    packed = _from_varints(
        get_bytes_and_offsets(fragments["counters"].combine_chunks())[0]
    )
    sizes = fragments["n_counters"].to_numpy()
    prefix_sums = sizes_to_offsets(packed >> 1)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
    ), 1 + (packed & 1)


def _build_responses(fragments: pa.Table, is_saturated: np.ndarray) -> pa.Table:
    """Build a response for each fragment, with one bit per counter that is set if the counter has reached two."""
    positions, offsets = _get_bit_positions(fragments["n_counters"].to_numpy())
    bits = np.zeros(8 * offsets[-1], bool)
    bits[positions] = is_saturated
    bitmaps = to_binary_array(np.packbits(bits), offsets)
    return fragments.select(["sender", "shard", "n_counters"]).append_column(
        "is_full", bitmaps
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Return one sender's saturation flags in counter order."""
    responses = responses.sort_by("shard")
    positions, _ = _get_bit_positions(responses["n_counters"].to_numpy())
    return np.unpackbits(
        get_bytes_and_offsets(responses["is_full"].combine_chunks())[0]
    ).view(bool)[positions]


def _get_bit_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets of byte-aligned messages, given their sizes in bits."""
    offsets = sizes_to_offsets((sizes + 7) // 8)
    return (
        np.arange(sizes.sum())
        + np.repeat((8 * offsets - sizes_to_offsets(sizes))[:-1], sizes),
        offsets,
    )


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and the offset of each value."""
    offsets = sizes_to_offsets(np.maximum(1, (np.frexp(values)[1] + 6) // 7))
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encoded, offsets


def _from_varints(encoded: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | encoded[positions] & 127
    return values
