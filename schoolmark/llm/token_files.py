"""Tokenize a corpus into flat token files for training, using a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import split_batches
from schoolmark.llm.columns import text_or_empty
from schoolmark.session import cut_lineage
from schoolmark.sources.arrow_files import resolve_uri
from schoolmark.sources.files import Folder

# GPT-2 pre-tokenization pattern. BPE merges are applied within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts can contain runs that overflow the stack in tiktoken's built-in splitter.
MAX_CHARS_TO_SPLIT = 200_000


class Vocabulary(NamedTuple):
    """A mapping from byte strings to token ids. The id after the highest one is the document separator."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local `.tiktoken` file, which has a base64-encoded token and its id on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    @property
    def separator(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def token_type(self) -> str:
        return "<u2" if self.separator < 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Write each text's tokens in full, followed by the separator, to one file per task in a PyArrow-accessible folder.

    Returns a manifest row per document: `doc_id`, `path`, `doc_index` within the file, and `length`, a lower bound on
    the file size in bytes that is exact on its last row. Files from failed tasks are not listed; none are overwritten.

    Null and empty texts become documents with no tokens. Duplicate rows and null ids are written as usual, and
    empty input returns no rows. Other columns are ignored.
    """
    output_dir = Folder(docs.sparkSession, folder)
    output_dir.create()
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    write_partition = partial(_write_file, output_dir.uri, vocabulary)
    return cut_lineage(
        texts.mapInArrow(
            write_partition, "doc_id long, path string, doc_index long, length long"
        )
    )


def build_tokenizer(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a text of any length as token ids."""
    # Imported lazily because no other operator needs these packages.
    import regex
    import tiktoken

    make_encoding = partial(
        tiktoken.Encoding,
        "vocabulary",
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoding = make_encoding(pat_str=vocabulary.split_pattern)
    get_no_split_encoding = cache(partial(make_encoding, pat_str="(?s).+"))

    def encode(text: str) -> np.ndarray:
        if len(text) <= MAX_CHARS_TO_SPLIT:
            return encoding.encode_to_numpy(text)
        pieces = (match[0] for match in regex.finditer(vocabulary.split_pattern, text))
        return np.fromiter(
            chain.from_iterable(map(get_no_split_encoding().encode_ordinary, pieces)),
            np.uint32,
        )

    return encode


def _write_file(
    folder: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = build_tokenizer(vocabulary)
    separator = vocabulary.separator
    token_type = vocabulary.token_type
    uri = os.path.join(folder, f"{uuid.uuid4().hex}.tokens")
    docs_written = 0
    file_system, path = resolve_uri(uri)
    with file_system.open_output_stream(path) as file:
        for batch in split_batches(batches, "text"):
            for text in batch["text"].to_pylist():
                file.write(
                    np.append(encode(text), separator).astype(token_type).tobytes()
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "path": pa.repeat(uri, batch.num_rows),
                    "doc_index": docs_written + np.arange(batch.num_rows),
                    "length": pa.repeat(file.tell(), batch.num_rows),
                }
            )
            docs_written += batch.num_rows
