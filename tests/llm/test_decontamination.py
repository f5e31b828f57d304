import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from skyledger.llm.decontamination import (
    drop_contaminated,
    build_benchmark_ngrams,
    measure_contamination,
)
from skyledger.llm.postings import PositionalIndex
from skyledger.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_multiset,
    documents,
    create_dataframe,
    lower_ascii,
    generate_text,
    read_rows,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = " ".join(f"q{i}" for i in range(20))


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_expected_contamination(texts, items):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    for words in map(words_of, texts):
        matched_positions, matched_item_ids = set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + width]]
        yield len(words), len(matched_positions), sorted(matched_item_ids - {None})


def compute_expected_matches(words, phrases, slop, exact):
    """Return the spans matching any of the phrases, with overlapping spans merged."""
    spans = []
    for start, phrase in (
        (i, phrase)
        for i, word in enumerate(words)
        for phrase in phrases
        if word == phrase[0]
    ):
        candidates = iter(
            enumerate(words[start : start + len(phrase) + slop], start + 1)
        )
        end = [
            next((word_end for word_end, word in candidates if word == term), None)
            for term in phrase
        ][-1]
        if end and (end - start == len(phrase)) == exact:
            if spans and start < spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
    return spans


def test_query_matches_brute_force(spark, medium_dir):
    corpus = read_rows(medium_dir, "documents")
    items = [tuple(row.values()) for row in read_rows(medium_dir, "benchmark")]
    expected = Counter()
    for row, (n_words, n_hit, item_ids) in zip(
        corpus, compute_expected_contamination([row["text"] for row in corpus], items)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        ] += 1
    assert any(row[-1] for row in expected)
    assert (
        collect_multiset(benchmark_contamination(spark, medium_dir).drop("n_near"), "*")
        == expected
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10**6), (2, 10**6), (3, 900)])
def test_phrase_and_proximity_search_matches_brute_force_across_segments_and_blocks(
    spark, slop, block_bytes
):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 5, 3, 2, 1], k=rng.randrange(40)) for _ in range(80)
    ]
    phrases = [
        (rng.randrange(12), rng.choices("abcdef", k=rng.randint(1, 5)))
        for _ in range(40)
    ]
    index = PositionalIndex.build(
        documents(spark, [" ".join(words) for words in texts]), segment_bytes=200
    )
    assert index.postings.agg(F.max(size("gaps"))).first()[0] <= 100
    queries_df = create_dataframe(
        spark, [*phrases, (1, []), (2, None)], "query_id int, terms array<string>"
    )
    matches_df = index.search(queries_df, slop, block_bytes)
    assert collect_multiset(
        matches_df, "doc_id", "query_id", "exact", "start", "end"
    ) == Counter(
        (doc_id, query_id, exact, *span)
        for doc_id, words in enumerate(texts)
        for query_id in range(12)
        for exact in (True, False)
        for span in compute_expected_matches(
            words,
            [
                terms
                for phrase_query_id, terms in phrases
                if phrase_query_id == query_id
            ],
            slop,
            exact,
        )
    )


def test_phrases_exceeding_one_block_give_same_matches_without_driver_collect(
    spark, monkeypatch, limit_broadcasts
):
    texts = [
        PASSAGE,
        f"{generate_text(1, 40)} {PASSAGE}",
        PASSAGE.replace("q9 ", "q9 new "),
        "x y",
        None,
    ]
    index = PositionalIndex.build(
        documents(spark, texts, [0, None, 2, 2, 4]), segment_bytes=200
    )
    ngrams_df = build_benchmark_ngrams(
        create_dataframe(
            spark,
            [(1 << 40, PASSAGE), (None, "x y"), (3, "x unheard")],
            BENCHMARK_SCHEMA,
        )
    )
    expected = collect_multiset(index.search(ngrams_df, 2), "*")
    assert {row[2] for row in expected} == {1 << 40, None}
    limit_broadcasts("-1")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(ngrams_df), "toArrow", lambda df: pytest.fail("phrases were collected")
        )
        matches_df = index.search(ngrams_df, 2, block_bytes=300)
    assert collect_multiset(matches_df, "*") == expected


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    items = [(10, PASSAGE), (10, PASSAGE), (9, PASSAGE[3:]), (3, "École 東京")]
    items += [(None, "x"), (4, None), (5, "!"), (6, "z " * 60)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{VERY_LONG_TEXT} {PASSAGE}",
        PASSAGE.upper().replace(" ", ",\n"),
        PASSAGE[:37],
    ]
    texts += ["z " * 5000, "École_東京"]
    contamination_df = measure_contamination(
        documents(spark, texts),
        with_clashing_columns(create_dataframe(spark, items, BENCHMARK_SCHEMA)),
    )
    rows = (
        contamination_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids")
        .collect()
    )
    assert [*map(tuple, rows)] == [*compute_expected_contamination(texts, items)]


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    near_match = PASSAGE.replace("q9 ", "q9 new ")
    texts = [
        f"{PASSAGE} {generate_text(1, 380)}",
        f"{PASSAGE} {generate_text(1, 381)}",
        near_match,
    ]
    texts += [PASSAGE, "ba", PASSAGE, "ba", "ba", None]
    ids = [0, 1, 2, None, None, 5, 5, 5, 6]
    corpus_df = documents(spark, texts, ids)
    benchmark_df = create_dataframe(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    contamination = collect_multiset(
        measure_contamination(corpus_df, benchmark_df),
        "doc_id",
        "n_hit",
        "n_near",
        "contaminated",
    )
    assert contamination.total() == len(texts)
    assert {(0, 20, 20, True), (1, 20, 20, False), (2, 0, 21, False)} < set(
        contamination
    )
    decontaminated_df = drop_contaminated(corpus_df, benchmark_df)
    assert decontaminated_df.dtypes == corpus_df.dtypes
    assert collect_multiset(decontaminated_df, "doc_id", "text") == Counter(
        (ids[i], texts[i]) for i in (1, 2, 4, 6, 7, 8)
    )


def test_handles_empty_tables(spark):
    assert (
        measure_contamination(
            documents(spark, []),
            create_dataframe(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    rows = measure_contamination(
        documents(spark, [PASSAGE]), create_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert [*map(tuple, rows)] == [(0, 20, 0, [], False, 0)]
