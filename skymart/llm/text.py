"""Shared word tokenization and helpers for passing text to Python workers through Arrow."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARACTERS = 1 << 15
PADDING = 4

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def set_default_arrow_batch_size() -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a limit.

    A worker never releases the memory used by its largest batch, and larger batches are no faster for text.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield texts as UTF-8 bytes one at a time to avoid copying the whole batch. Nulls become empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Like `iter_utf8_bytes`, but yield strings. Invalid UTF-8 bytes become the replacement character."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


class CharacterBatch(NamedTuple):
    """A batch of lowercased code points, where ``codes[bounds[i]:bounds[i + 1]]`` is a chunk of text ``rows[i]``.

    Each chunk has one leading space and `PADDING` trailing spaces. A batch is shorter than 3 * `CHUNK_CHARACTERS`.
    """

    rows: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray


def iter_character_batches(
    texts: pa.Array, shared_words: int = 0
) -> Iterator[CharacterBatch]:
    """Yield all characters of the texts in batches that fit in the CPU cache, regardless of text length.

    Every text has at least one chunk. Long texts are split at spaces into chunks that overlap by ``shared_words``.
    """
    rows, chunks, bounds = [], [], [0]

    def build_batch() -> CharacterBatch:
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        return CharacterBatch(np.array(rows), np.array(bounds), code_points)

    for row, text in enumerate(iter_strings(texts)):
        for chunk in _pieces(text.lower(), shared_words):
            rows.append(row)
            chunks.append(f" {chunk}{' ' * PADDING}")
            bounds.append(bounds[-1] + len(chunks[-1]))
            if bounds[-1] >= CHUNK_CHARACTERS:
                yield build_batch()
                rows, chunks, bounds = [], [], [0]
    if rows:
        yield build_batch()


def _pieces(text: str, shared_words: int) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARACTERS:
        midpoint = start + CHUNK_CHARACTERS // 2
        split_points = [start + CHUNK_CHARACTERS]
        for _ in range(1 + shared_words):
            space_index = text.rfind(" ", midpoint, split_points[-1])
            split_points.append(split_points[-1] if space_index < 0 else space_index)
        yield text[start : split_points[1]]
        start = split_points[-1]
    yield text[start:]
