"""Exact token counts using batch encoding in Arrow UDFs. Only the lengths of the encodings are retained.

Batches are sized by bytes. Texts are split into chunks at boundaries that no token crosses, which bounds memory use on
long texts. Each task keeps a bounded cache of token counts per chunk and encodes only the cache misses.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from skyledger.llm.arrays import segment_sums
from skyledger.llm.batches import slice_by_bytes, sanitize_text
from skyledger.llm.words import concat_padded_texts, substrings

BATCH_BYTES = 8 << 20
REMEMBERED_BYTES = 8 << 20

# The tokenizer uses over 100 bytes per token, so keep the input to each encode call small.
_ENCODED_AT_ONCE = 1 << 16
# UTF-8 lead bytes of whitespace, control characters and the SentencePiece space marker (U+2581).
_MAY_BE_BLANK = bytes(range(0x21)) + b"\x7f\xc2\xe1\xe2\xe3"
# Synthetic texts with boundary edge cases. If splitting changes their token counts, the tokenizer gets unsplit texts.
_PROBES = (
    "It's one of the  best, isn't it? \n\nIn 2024 - 12 345 items.\n\tif x:\n    return y \u00a0 z ",
    " <s> a </s> <|endoftext|> e \u0301 ΟΔΟΣ Σ 東京 タワー 🙂 ▁ a▁ b!\nc ;\n) New York",
)


class TokenCounter:
    """Counts tokens by splitting texts into chunks before the ``boundaries`` bytes.

    ``lengths`` returns the token count of each string in a list. ``supplies_space`` means that the tokenizer adds a
    prefix space to each input, so the space at each split point must be dropped.
    """

    def __init__(
        self,
        lengths: Callable[[list[str]], list[int]],
        boundaries: bytes,
        supplies_space: bool,
    ) -> None:
        self.lengths = lengths
        self.boundaries = boundaries
        self.supplies_space = supplies_space
        self._known = pa.array([], pa.large_string())
        self._known_lengths = np.zeros(0, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the total token count of each text."""
        data, offsets = concat_padded_texts(texts)
        split_points = self._safe_cuts(data)
        starts = np.sort(
            np.concatenate([offsets[:-1] + 1, split_points + self.supplies_space]),
            kind="stable",
        )
        ends = np.sort(np.concatenate([offsets[1:] - 1, split_points]), kind="stable")
        return segment_sums(
            self._piece_lengths(substrings(data, starts, ends)),
            np.searchsorted(starts, offsets),
            np.int64,
        )

    def _piece_lengths(self, chunks: pa.Array) -> np.ndarray:
        # Dictionary indices follow first appearance, so cached chunks keep their indices and new ones are appended.
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        n_cached = len(self._known)
        uncached = dict_encoded.dictionary[n_cached:]
        batches = (
            uncached[batch].to_numpy(zero_copy_only=False).tolist()
            for batch in slice_by_bytes(uncached, _ENCODED_AT_ONCE)
        )
        lengths = np.concatenate(
            [self._known_lengths, *map(self.lengths, batches)], dtype=np.int32
        )
        # Frequent chunks tend to appear early, so evict the newest cache entries.
        cache_slice = next(
            slice_by_bytes(dict_encoded.dictionary, REMEMBERED_BYTES), slice(0)
        )
        self._known, self._known_lengths = (
            dict_encoded.dictionary[cache_slice],
            lengths[cache_slice],
        )
        return lengths[dict_encoded.indices.to_numpy()[n_cached:]]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of single boundary bytes between two characters that cannot be whitespace."""
        is_boundary, is_blank = (
            np.isin(np.arange(256), list(byte_set))
            for byte_set in (self.boundaries, _MAY_BE_BLANK)
        )
        non_blank = ~is_blank[data]
        candidates = (
            np.flatnonzero(non_blank[:-2] & is_boundary[data[1:-1]] & non_blank[2:]) + 1
        )
        after_blank = (data[candidates - 1] >= 0x80) & (
            (data[candidates - 2] == 0xC2) | (data[candidates - 3] & 0xFC == 0xE0)
        )
        return candidates[~after_blank]


def load_counter(suffix: str, tokenizer_bytes: bytes) -> TokenCounter:
    """Build a token counter from the contents of a ``.json`` (tokenizers) or ``.model`` (SentencePiece) file."""
    if suffix == ".json":
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode, boundary_sets = partial(
            tokenizer.encode_batch_fast, add_special_tokens=False
        ), (b" \t\n", b" ", b"")
    elif suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes)
        encode, boundary_sets = partial(processor.encode, num_threads=1), (b" ", b"")
    else:
        raise ValueError(f"a tokenizer file ends in .json or .model, not {suffix!r}")

    def get_token_counts(texts: list[str]) -> list[int]:
        return [*map(len, encode(texts))]

    counters = (
        TokenCounter(get_token_counts, boundaries, supplies_space=suffix == ".model")
        for boundaries in boundary_sets
    )
    return next(
        counter
        for counter in counters
        if counter.count(pa.array(_PROBES)).tolist() == get_token_counts([*_PROBES])
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full ``text``.

    No special tokens are added, and nothing is truncated or padded. Null text is treated as empty, duplicate rows are
    preserved, and other columns are ignored. ``tokenizer_path`` only needs to exist on the driver.
    """
    suffix = Path(tokenizer_path).suffix
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    load_counter(suffix, tokenizer_bytes)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_bytes)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(suffix, tokenizer_broadcast.value)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, batch_bytes):
                yield pa.array(counter.count(texts[row_slice]))

    return documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        arrow_udf(count_batch_tokens, "bigint")(sanitize_text("text")).alias(
            "n_tokens"
        ),
    )
