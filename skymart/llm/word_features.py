"""Hashed word features of whole texts: words, their stems, bigrams and skip-grams."""

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skymart.llm.text import CHUNK_CHARACTERS, CharacterBatch, iter_character_batches

_BUCKET_BITS = 20
# Unigrams and word pairs use separate bucket ranges, so the far more numerous pairs never collide with unigrams.
FIRST_PAIR_BUCKET = 1 << _BUCKET_BITS
NUM_BUCKETS = 2 * FIRST_PAIR_BUCKET

# Stem by truncation, since the inflected forms of a word share a prefix.
_STEM_LENGTH = 5
# Distance between the two words of a pair: 1 for bigrams, 2 for skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Features(NamedTuple):
    """A text's distinct hash buckets in ascending order, and its word count."""

    buckets: np.ndarray
    words: int


def extract_word_features(texts: pa.Array) -> Iterator[Features]:
    """Extract the features of each full text. Words are runs of letters and digits."""
    return (
        functools.reduce(_merge_features, passages)
        for passages in extract_passage_features(texts)
    )


def extract_passage_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> Iterator[list[Features]]:
    """Yield each text's features per passage (on the order of 1,000 words), filtered by ``bucket_mask`` if given."""
    hasher = _PolynomialHasher(bucket_mask)
    batches = iter_character_batches(texts, shared_words=max(_PAIR_DISTANCES))
    passages = (
        passage
        for batch in batches
        for passage in zip(batch.rows, hasher.features(batch))
    )
    for _, text_passages in itertools.groupby(passages, key=lambda passage: passage[0]):
        yield [features for _, features in text_passages]


class _PolynomialHasher:
    """Computes polynomial hashes modulo 2**64. The hash of any span in a batch is derived from two prefix sums."""

    def __init__(self, bucket_mask: np.ndarray | None):
        self._wanted = bucket_mask
        self._powers, self._inverse_powers = (
            np.full(
                3 * CHUNK_CHARACTERS, pow(_GOLDEN_RATIO, exponent, 2**64), np.uint64
            ).cumprod()
            for exponent in (1, -1)
        )
        # The few characters beyond the first two Unicode planes are ideographs and share the last lookup entry.
        self._in_word = np.append(
            np.strings.isalnum(np.arange(0x20000, dtype="<u4").view("<U1")), True
        )

    def features(self, batch: CharacterBatch) -> Iterator[Features]:
        is_word_char = self._in_word.take(batch.codes, mode="clip")
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        before_starts = boundaries[::2]
        word_ends = boundaries[1::2]
        prefix_sums = (batch.codes * self._powers[: len(batch.codes)]).cumsum()
        word_hashes, stem_hashes = (
            _mix_hashes(
                (prefix_sums[end] - prefix_sums[before_starts])
                * self._inverse_powers[before_starts]
                + salt
            )
            for salt, end in enumerate(
                [word_ends, np.minimum(word_ends, before_starts + _STEM_LENGTH)]
            )
        )
        word_counts = np.diff(np.searchsorted(before_starts, batch.bounds))
        passage_ids = np.arange(len(word_counts)).repeat(word_counts)

        keys = [
            self._keys(passage_ids, word_hashes, 0),
            self._keys(passage_ids, stem_hashes, 0),
        ]
        for gap in _PAIR_DISTANCES:
            pair_hashes = _mix_hashes(
                (word_hashes[:-gap] + gap) * _GOLDEN_RATIO + word_hashes[gap:]
            )
            same_passage = passage_ids[:-gap] == passage_ids[gap:]
            keys.append(
                self._keys(
                    passage_ids[gap:][same_passage],
                    pair_hashes[same_passage],
                    FIRST_PAIR_BUCKET,
                )
            )
        keys = _sorted_unique(np.concatenate(keys))
        buckets = (keys & (NUM_BUCKETS - 1)).astype(np.int32)
        spans = itertools.pairwise(
            keys.searchsorted(np.arange(len(batch.bounds)) * NUM_BUCKETS).tolist()
        )
        return (
            Features(buckets[start:stop], count)
            for (start, stop), count in zip(spans, word_counts.tolist())
        )

    def _keys(
        self, passage_ids: np.ndarray, hashes: np.ndarray, bucket_offset: int
    ) -> np.ndarray:
        """Pack each passage ID and hash bucket into a single integer key."""
        buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64) + bucket_offset
        selected = (
            slice(None)
            if self._wanted is None
            else np.flatnonzero(self._wanted.take(buckets))
        )
        return passage_ids[selected] * NUM_BUCKETS + buckets[selected]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * _GOLDEN_RATIO


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _merge_features(first: Features, second: Features) -> Features:
    return Features(
        _sorted_unique(np.concatenate([first.buckets, second.buckets])),
        first.words + second.words,
    )
