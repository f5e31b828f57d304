"""A positional inverted index in a Spark table, with exact phrase and proximity search.

The corpus is split into segments of a few megabytes. The table has one row per segment and term, holding the term's
delta-encoded positions in that segment. Segment size bounds every posting list, even for frequent terms, and no text
spans segments, so segments are searched independently. Candidate phrase starts come from the postings of the term
that is rarest in the corpus, shifted by its offset, and are intersected with the other terms' postings, rarest first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from skyledger.llm.batches import slice_by_bytes
from skyledger.llm.texts import lower_ascii, sanitize_text
from skyledger.llm.words import LETTERS_AND_DIGITS, split_words
from skyledger.operators.joins import fits_broadcast, skew_safe_left_join, semi_join
from skyledger.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 4 << 20
PHRASE_BLOCK_BYTES = 32 << 20

# Tokens are never empty, so the empty string is a safe sentinel for the row that lists a segment's documents.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = "segment bigint, term string, frequency bigint, gaps array<int>, doc_ids array<bigint>, lengths array<int>"
_MATCHES_SCHEMA = (
    "slot bigint, doc_id bigint, query int, exact boolean, start bigint, end bigint"
)
_ROUTED_MATCHES_SCHEMA = (
    "slot bigint, doc_id bigint, query bigint, exact boolean, start bigint, end bigint"
)
_CANDIDATE_BATCH_SIZE = 1 << 18
_POSITION_MASK = (1 << 32) - 1


def tokenize(text: Column | str) -> Column:
    """Split text into index terms: lowercase A to Z and split on non-alphanumeric ASCII characters."""
    return regexp_extract_all(lower_ascii(sanitize_text(text)), lit(WORD_PATTERN), 0)


def _build_inverted_index(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], LETTERS_AND_DIGITS)
    encoded = words.encoded()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK
    frequencies = np.bincount(term_ids, minlength=vocab_size + 1)
    bounds = lengths_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=0)
    gaps[bounds[:vocab_size]] = positions[bounds[:vocab_size]]
    directory_bounds = lengths_to_offsets(np.repeat([0, len(batch)], [vocab_size, 1]))
    return pa.record_batch(
        {
            "segment": pa.repeat(batch["slot"][0], vocab_size + 1),
            "term": pa.concat_arrays(
                [encoded.dictionary.cast(pa.string()), pa.array([_DIRECTORY_TERM])]
            ),
            "frequency": frequencies,
            "gaps": pa.ListArray.from_arrays(bounds, gaps.astype(np.int32)),
            "doc_ids": pa.ListArray.from_arrays(directory_bounds, batch["doc_id"]),
            "lengths": pa.ListArray.from_arrays(
                directory_bounds, words.counts.astype(np.int32)
            ),
        }
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], segment_bytes):
            yield _build_inverted_index(batch[row_slice])


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of phrases. Phrase ``i`` belongs to ``queries[i]`` and has ``terms[bounds[i]:bounds[i + 1]]``.

    Terms are indices into ``vocabulary``. ``rarest_first`` uses the same bounds and holds term offsets by ascending
    frequency.
    """

    vocabulary: pa.Array
    queries: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    rarest_first: np.ndarray

    def lengths(self, phrase_ids: np.ndarray) -> np.ndarray:
        return self.bounds[phrase_ids + 1] - self.bounds[phrase_ids]

    def offset(self, phrase_ids: np.ndarray, rank: int) -> np.ndarray:
        """Return the offset of each phrase's term at frequency ``rank`` (0 is rarest), clamped to its most frequent."""
        return self.rarest_first[
            np.minimum(self.bounds[phrase_ids] + rank, self.bounds[phrase_ids + 1] - 1)
        ]

    def term(self, phrase_ids: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        return self.terms[self.bounds[phrase_ids] + offsets].astype(np.int64)


def _decode_postings(posting_lists: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    """Decode a segment's postings into sorted ``term << 32 | position`` values, followed by a sentinel."""
    encoded = pa.table(
        {
            "term": pc.index_in(posting_lists["term"], vocabulary),
            "gaps": posting_lists["gaps"],
        }
    )
    posting_lists = encoded.drop_null().sort_by("term")
    gaps = posting_lists["gaps"].combine_chunks()
    lengths = gaps.value_lengths().to_numpy()
    prefix_sums = lengths_to_offsets(gaps.flatten().to_numpy())
    bases = (posting_lists["term"].to_numpy().astype(np.int64) << 32) - prefix_sums[
        lengths_to_offsets(lengths)[:-1]
    ]
    return np.append(
        prefix_sums[1:] + np.repeat(bases, lengths), np.iinfo(np.int64).max
    )


def _seek(
    postings: np.ndarray, term_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each term's first occurrence at or after the given position, or an out-of-range position if none."""
    return np.minimum(
        postings[np.searchsorted(postings, (term_ids << 32) + positions)]
        - (term_ids << 32),
        _POSITION_MASK - 1,
    )


def _intersect(
    postings: np.ndarray, block: _PhraseBlock, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase IDs and starts where every term occurs at its expected position or up to ``slop`` words later."""
    all_phrase_ids = np.arange(len(block.queries))
    anchor_offsets = block.offset(all_phrase_ids, 0)
    anchor_terms = block.term(all_phrase_ids, anchor_offsets)
    list_starts, list_ends = np.searchsorted(
        postings, [anchor_terms << 32, anchor_terms + 1 << 32]
    )
    for batch_slice in slice_by_size(
        list_ends - list_starts, _CANDIDATE_BATCH_SIZE // (slop + 1)
    ):
        counts = list_ends[batch_slice] - list_starts[batch_slice]
        phrase_ids = np.repeat(all_phrase_ids[batch_slice], counts)
        starts = (
            postings[concat_ranges(list_starts[batch_slice], counts)] & _POSITION_MASK
        ) - anchor_offsets[phrase_ids]
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        starts = np.maximum(starts[:, None] - np.arange(slop + 1), 0).ravel()
        for rank in range(block.lengths(phrase_ids).max(initial=0)):
            offsets = block.offset(phrase_ids, rank)
            positions = _seek(
                postings, block.term(phrase_ids, offsets), starts + offsets
            )
            within_slop = positions <= starts + offsets + np.where(offsets, slop, 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        yield phrase_ids, starts


def _find_match_ends(
    postings: np.ndarray,
    block: _PhraseBlock,
    phrase_ids: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return the end of the shortest span from each start that contains the phrase's terms in order."""
    ends = starts + 1
    lengths = block.lengths(phrase_ids)
    for offset in range(1, lengths.max(initial=0)):
        active = offset < lengths
        ends[active] = (
            _seek(postings, block.term(phrase_ids[active], offset), ends[active]) + 1
        )
    return ends


def _merge_overlapping(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as one (start, end) column per span."""
    starts, ends = np.sort(spans)
    breaks = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.array(
        [np.append(starts[:1], starts[breaks + 1]), np.append(ends[breaks], ends[-1:])]
    )


def _search_segment(
    posting_lists: pa.Table, block: _PhraseBlock, slop: int
) -> pa.Table:
    directory = posting_lists.filter(pc.field("term") == _DIRECTORY_TERM)
    doc_bounds = lengths_to_offsets(directory["lengths"][0].values.to_numpy())
    postings = _decode_postings(posting_lists, block.vocabulary)

    spans = np.zeros((2, 0), np.int64)
    for phrase_ids, starts in _intersect(postings, block, slop):
        ends = _find_match_ends(postings, block, phrase_ids, starts)
        insertions = ends - starts - block.lengths(phrase_ids)
        is_match = (insertions <= slop) & (
            ends <= doc_bounds[np.searchsorted(doc_bounds, starts, "right")]
        )
        # Pack the query and the exact-match flag into the high bits so that spans only overlap when both are equal.
        group_keys = (
            block.queries[phrase_ids].astype(np.int64) << 1 | (insertions == 0)
        ) << 32
        spans = _merge_overlapping(
            np.hstack([spans, (group_keys + [starts, ends])[:, is_match]])
        )

    group_keys, (starts, ends) = spans[0] >> 32, spans & _POSITION_MASK
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    return pa.table(
        {
            "slot": directory["segment"][0].as_py() + doc_indices,
            "doc_id": directory["doc_ids"][0].values.take(doc_indices),
            "query": (group_keys >> 1).astype(np.int32),
            "exact": group_keys & 1 == 1,
            "start": starts - doc_bounds[doc_indices],
            "end": ends - doc_bounds[doc_indices],
        }
    )


def _search_routed(posting_lists: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Search a segment for the phrases (``query``, ``terms``, ``rarest_first``) routed to it."""
    queries = phrases["query"].combine_chunks().dictionary_encode()
    terms = phrases["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    bounds = lengths_to_offsets(terms.value_lengths().to_numpy())
    rarest_first = phrases["rarest_first"].combine_chunks().flatten().to_numpy()
    block = _PhraseBlock(
        encoded.dictionary,
        queries.indices.to_numpy(),
        bounds,
        encoded.indices.to_numpy(),
        rarest_first,
    )
    matches = _search_segment(posting_lists, block, slop)
    return matches.set_column(
        matches.schema.get_field_index("query"),
        "query",
        queries.dictionary.take(matches["query"]),
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping (``start``, ``end``) spans within each group of ``keys``, which must include ``slot``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") >= prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _with_directory_term(terms: DataFrame) -> DataFrame:
    return terms.toDF("term").union(
        terms.sparkSession.range(1, numPartitions=1).select(lit(_DIRECTORY_TERM))
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index over a corpus's materialized ``postings``, which can be saved and reloaded for later searches.

    Every indexed row has a unique ``slot``, even if its ``doc_id`` is null or duplicated.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        only_terms: DataFrame | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index each document's full ``text`` under its integer ``doc_id``. Null texts have no terms.

        If the queries are known in advance, pass ``only_terms`` (one column) to avoid storing unused posting lists.
        """
        slot = monotonically_increasing_id().alias("slot")
        rows = documents.select(
            slot, col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        postings = rows.mapInArrow(
            partial(_build_segments, segment_bytes=segment_bytes), _POSTINGS_SCHEMA
        )
        if only_terms is not None:
            required_terms = materialize(_with_directory_term(only_terms).distinct())
            if fits_broadcast(required_terms):
                postings = postings.join(broadcast(required_terms), "term", "left_semi")
            else:
                # Slots depend on row order, so materialize them before a shuffle can trigger a task retry.
                postings = semi_join(materialize(postings), required_terms)
        return cls(materialize(postings))

    def documents(self) -> DataFrame:
        """Return ``slot``, ``doc_id`` and ``n_words`` for every indexed row."""
        directories = self.postings.filter(col("term") == _DIRECTORY_TERM)
        return directories.select(
            "segment", posexplode(arrays_zip("doc_ids", "lengths"))
        ).select(
            (col("segment") + col("pos")).alias("slot"),
            col("col.doc_ids").alias("doc_id"),
            col("col.lengths").cast("bigint").alias("n_words"),
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find occurrences of ``phrases`` (``query_id``, and ``terms`` as returned by :func:`tokenize`).

        A match contains a phrase's terms in order with at most ``slop`` words inserted, and is ``exact`` if none are.
        A query may have many phrases; its overlapping matches with the same ``exact`` flag are merged. Returns ``slot``,
        ``doc_id``, ``query_id``, ``exact``, ``start`` and ``end`` (0-based word offsets, end exclusive). Empty phrases
        match nothing. Phrase sets up to ``block_bytes`` are broadcast; larger ones are joined to the segments.
        """
        phrases = materialize(
            phrases.select("query_id", "terms").filter(size("terms") > 0).distinct()
        )
        total_bytes = (
            phrases.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 1
        )
        num_blocks = math.ceil(total_bytes / block_bytes)
        return (
            self._search_by_join(phrases, slop, num_blocks)
            if num_blocks > 1
            else self._search_block(phrases, slop)
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Add ``rarest_first``, the term offsets sorted by ascending corpus frequency, to the materialized phrases."""
        frequencies = materialize(
            self.postings.groupBy("term").agg(F.sum("frequency").alias("frequency"))
        )
        terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        sorted_terms = sort_array(
            collect_list(struct(zeroifnull("frequency"), "offset"))
        )
        term_orders = (
            skew_safe_left_join(terms, frequencies, "term")
            .groupBy("phrase")
            .agg(sorted_terms["offset"].alias("rarest_first"))
        )
        return phrases.join(term_orders, "phrase")

    def _search_by_join(
        self, phrases: DataFrame, slop: int, num_blocks: int
    ) -> DataFrame:
        """Route each phrase to the segments containing its rarest term, and search each one block at a time."""
        phrases = materialize(
            phrases.withColumn("phrase", monotonically_increasing_id())
        )
        query_lookup = materialize(
            phrases.groupBy(col("query_id").alias("name")).agg(
                F.min("phrase").alias("query")
            )
        )
        routed_phrases = materialize(
            self._by_rarity(phrases)
            .join(query_lookup, col("query_id").eqNullSafe(col("name")))
            .withColumn("term", get("terms", col("rarest_first")[0]))
            .join(self.postings.select("term", "segment"), "term")
            .withColumn("block", pmod(xxhash64("query_id", "terms"), lit(num_blocks)))
            .select("segment", "block", "query", "terms", "rarest_first")
        )
        required_terms = routed_phrases.select(
            "segment",
            "block",
            explode(array_append("terms", _DIRECTORY_TERM)).alias("term"),
        )
        posting_lists = self.postings.join(
            materialize(required_terms.distinct()), ["segment", "term"]
        )

        def search_group(segment: pa.Table, segment_phrases: pa.Table) -> pa.Table:
            return _search_routed(segment, segment_phrases, slop)

        cogrouped = posting_lists.groupBy("segment", "block").cogroup(
            routed_phrases.groupBy("segment", "block")
        )
        matches = cogrouped.applyInArrow(search_group, _ROUTED_MATCHES_SCHEMA)
        matches_with_ids = merge_spans(
            matches, "slot", "doc_id", "query", "exact"
        ).join(query_lookup.toDF("query_id", "query"), "query")
        return materialize(
            matches_with_ids.select(
                "slot", "doc_id", "query_id", "exact", "start", "end"
            )
        )

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        table = phrases.toArrow()
        queries = (
            table["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        lengths = table["terms"].combine_chunks().value_lengths().to_numpy()
        encoded = table["terms"].combine_chunks().flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        bounds = lengths_to_offsets(lengths)

        required_terms = _with_directory_term(
            spark.createDataFrame(pa.table({"term": vocabulary}))
        )
        posting_lists = self.postings.join(
            broadcast(required_terms), "term", "left_semi"
        )
        term_counts = (
            posting_lists.groupBy("term")
            .agg(F.sum("frequency").alias("frequency"))
            .toArrow()
        )
        frequencies = (
            term_counts["frequency"]
            .take(pc.index_in(vocabulary, term_counts["term"]))
            .fill_null(0)
            .to_numpy()
        )
        rarest_first = np.lexsort(
            (frequencies[term_ids], lengths_to_segment_ids(lengths))
        ) - np.repeat(bounds[:-1], lengths)
        broadcast_block = spark.sparkContext.broadcast(
            (
                vocabulary,
                queries.indices.to_numpy(),
                bounds,
                term_ids,
                rarest_first.astype(np.int32),
            )
        )

        def search_group(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, _PhraseBlock(*broadcast_block.value), slop)

        matches = posting_lists.groupBy("segment").applyInArrow(
            search_group, _MATCHES_SCHEMA
        )
        query_lookup = pa.table(
            {
                "query": np.arange(len(queries.dictionary)),
                "query_id": queries.dictionary,
            }
        )
        matches_with_ids = matches.join(
            broadcast(spark.createDataFrame(query_lookup)), "query"
        )
        result = materialize(
            matches_with_ids.select(
                "slot", "doc_id", "query_id", "exact", "start", "end"
            )
        )
        broadcast_block.destroy()
        return result
