"""Checkpoint texts as compressed blocks with unique ids, for jobs that make multiple passes over them."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import split_batches
from schoolmark.llm.frames import checkpoint_and_clean_shuffles

BLOCK_BYTES = 4 << 20


def checkpoint_blocks(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Checkpoint rows with a non-null binary `content` column as compressed Arrow blocks.

    Returns the blocks, each with a `block` id and a `packed` payload, and the total content size in bytes.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches(batches, "content", block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_bytes = pc.sum(pc.binary_length(batch["content"])).as_py()
            yield pa.record_batch(
                {"n_bytes": [n_bytes], "packed": [sink.getvalue().to_pybytes()]}
            )

    packed = texts.mapInArrow(serialize_batches, "n_bytes long, packed binary")
    blocks = checkpoint_and_clean_shuffles(
        packed.withColumn("block", F.monotonically_increasing_id())
    )
    return blocks, blocks.agg(F.sum("n_bytes")).first()[0] or 0


def deserialize_block(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and deserialized record batch of each stored block."""
    for batch in batches:
        yield from zip(
            batch["block"].to_pylist(),
            map(deserialize_block, batch["packed"]),
            strict=True,
        )
