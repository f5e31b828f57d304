"""Vectorised tokenisation and n-gram hashing for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)

SPACE = 0x20
WORDS_PER_CHUNK = 1 << 18

# An odd constant near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_translation_table(separator_pattern: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lower-cases A-Z."""
    table = bytes(range(256))
    return re.sub(
        separator_pattern.encode(), b" ", table.lower() if lower_case else table
    )


WHITE_SPACE = r"[\x20\x09-\x0D]"
CASE_PRESERVING = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASED = build_translation_table(WHITE_SPACE, lower_case=True)
LETTERS_AND_DIGITS = build_translation_table(r"[^0-9a-z\x80-\xFF]", lower_case=True)
LETTERS = build_translation_table(r"[^a-z\x80-\xFF]", lower_case=True)


@dataclass(frozen=True)
class Features:
    """32-bit hashes of one feature type. The hashes for text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of features in each text."""
        return np.diff(self.bounds)

    def buckets(self, bits: int) -> np.ndarray:
        """Return each feature's bucket index in a hash table of ``2 ** bits`` buckets."""
        return ((self.hashes ^ (self.hashes >> 15)) * _HASH_MULTIPLIER) >> (32 - bits)

    def cells(self, bits: int) -> np.ndarray:
        """Pack each feature's text index (high bits) and bucket index (low bits) into one integer."""
        return lengths_to_segment_ids(self.counts) << bits | self.buckets(bits)

    def totals(self, tables: np.ndarray) -> np.ndarray:
        """Look up the features in each table of ``2 ** n`` buckets and sum the values per text and table."""
        buckets = self.buckets(tables.shape[1].bit_length() - 1).astype(np.intp)
        return np.stack(
            [segment_sums(table.take(buckets), self.bounds) for table in tables], axis=1
        )


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts stored as UTF-8 ``data``, with a single space before, between and after the words.

    Word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]``; text ``j`` has words ``bounds[j]:bounds[j + 1]``.
    """

    data: np.ndarray
    spaces: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        return substrings(
            self.data, self.spaces[:-1] + 1, self.spaces[1:]
        ).dictionary_encode()

    def hashed(self, max_characters: int | None = None) -> Features:
        """Hash each word, optionally truncating it to ``max_characters`` first."""
        encoded = self.encoded()
        vocabulary = encoded.dictionary
        if max_characters:
            vocabulary = pc.utf8_slice_codeunits(vocabulary, 0, max_characters)
        hashes = map(
            xxhash.xxh32_intdigest,
            vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
        return Features(
            np.fromiter(hashes, np.uint32, len(vocabulary))[encoded.indices.to_numpy()],
            self.bounds,
        )

    def character_ngrams(self, sizes: Sequence[int]) -> Iterator[Features]:
        """Yield hashed character n-grams (n > 1) of each space-padded word. A long text spans several chunks."""
        for start in range(0, len(self.spaces) - 1, WORDS_PER_CHUNK):
            end = min(start + WORDS_PER_CHUNK, len(self.spaces) - 1)
            chunk = self.data[self.spaces[start] : self.spaces[end] + 1]
            code_points = np.frombuffer(
                chunk.tobytes().decode().encode("utf-32-le"), np.uint32
            )
            widths = np.diff(np.flatnonzero(code_points == SPACE)) + 1
            bounds = np.clip(self.bounds, start, end) - start
            hashes = code_points
            within_word = np.ones(len(code_points) - 1, bool)
            for size in range(2, max(sizes) + 1):
                hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
                if size in sizes:
                    yield Features(
                        hashes[within_word],
                        lengths_to_offsets(np.maximum(widths - size + 1, 0))[bounds],
                    )
                within_word = within_word[:-1] & (code_points[size - 1 : -1] != SPACE)


def hash_word_bigrams(words: Features) -> Features:
    """Hash each pair of adjacent words within a text. A pair of identical words hashes to zero."""
    text_ids = lengths_to_segment_ids(words.counts)
    bigram_hashes = (words.hashes[1:] - words.hashes[:-1])[
        text_ids[1:] == text_ids[:-1]
    ]
    return Features(bigram_hashes, lengths_to_offsets(np.maximum(words.counts - 1, 0)))


def concat_padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated UTF-8 bytes and the text offsets."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    bounds = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges of UTF-8 ``data`` as strings. The ranges must be ascending and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words using a table from :func:`build_translation_table`. ``texts`` must not contain nulls."""
    data, text_bounds = concat_padded_texts(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table) or b" ", np.uint8)
    in_word = data != SPACE
    prev_in_word = np.concatenate(([False], in_word[:-1]))
    bounds = np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), text_bounds)
    keep_mask = in_word | prev_in_word
    keep_mask[0] = True
    data = data[keep_mask]
    return Words(data, np.flatnonzero(data == SPACE), bounds)
