"""Vectorized word tokenization and n-gram hashing for batches of texts, with no per-token Python loop."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from wattloom.llm.arrays import is_run_start, segment_ids, concat_ranges

# Bases for two independent rolling hashes. Any two odd numbers with well-mixed bits will work.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (n for n, pattern in indexed_patterns if re.match(pattern, bytes([byte]))),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a string array, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from offset and data buffers. Inverse of `to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@dataclass
class Words:
    """A tokenized batch of texts. `cuts` splits `data` into segments, and `is_word` marks those that are words."""

    text_offsets: np.ndarray
    data: np.ndarray
    cuts: np.ndarray
    is_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> Words:
        """Tokenize `texts`, where a word is a maximal run of bytes of the same non-zero class."""
        text_offsets, data = to_utf8_buffers(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(class_table) + b"\0", np.uint8
        )
        is_boundary = is_run_start(byte_classes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(text_offsets, data, boundaries, byte_classes[boundaries[:-1]] != 0)

    @cached_property
    def starts(self) -> np.ndarray:
        return self.cuts[:-1][self.is_word]

    @cached_property
    def ends(self) -> np.ndarray:
        return self.cuts[1:][self.is_word]

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return (
            from_utf8_buffers(self.cuts, self.data)
            .filter(pa.array(self.is_word))
            .dictionary_encode()
        )

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and lengths. A non-empty text with under `width` words yields one shingle."""
        lengths = np.minimum(self.counts, width)
        n_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), np.repeat(
            lengths, n_windows
        )


def window_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = FIRST_BASE,
):
    """Compute Rabin-Karp hashes modulo 2**64 over windows of well-mixed values, in constant time per window."""
    powers, inverse_powers = (
        np.full(len(values), b, np.uint64).cumprod()
        for b in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
