import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.arrays import slice_by_size, union_sets
from skyledger.llm.postings import WORD_PATTERN
from skyledger.llm.samples import sample_rows, collect_labelled_texts
from skyledger.llm.words import (
    CASE_PRESERVING,
    LETTERS_AND_DIGITS,
    split_words,
    hash_word_bigrams,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    label_connected_components,
)

TEXTS = st.lists(st.text("abAB1 \t\n\x0b\x00_.é\u00a0東🙂", max_size=12), max_size=6)


def split_words_by_text(texts, translation_table):
    words = split_words(pa.array(["skipped", *texts])[1:], translation_table)
    flat_words = words.encoded().to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    assert split_words_by_text(texts, CASE_PRESERVING) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert split_words_by_text(texts, LETTERS_AND_DIGITS) == [
        re.findall(WORD_PATTERN, lower_ascii(text)) for text in texts
    ]


@given(TEXTS)
def test_ngrams_respect_word_boundaries_and_bigrams_respect_text_boundaries(texts):
    words = split_words(pa.array(texts, pa.string()), CASE_PRESERVING)
    words_by_text = split_words_by_text(texts, CASE_PRESERVING)
    for size, features in zip((3, 5), words.character_ngrams((3, 5))):
        ngrams = [
            [
                f" {word} "[i : i + size]
                for word in tokens
                for i in range(len(word) + 3 - size)
            ]
            for tokens in words_by_text
        ]
        assert features.counts.tolist() == [len(text_ngrams) for text_ngrams in ngrams]
        ngram_hash_pairs = set(zip(sum(ngrams, []), features.hashes, strict=True))
        assert (
            len(ngram_hash_pairs)
            == len(set(sum(ngrams, [])))
            == len(set(features.hashes))
        )
    is_repeat = [
        left == right
        for tokens in words_by_text
        for left, right in zip(tokens, tokens[1:])
    ]
    assert (hash_word_bigrams(words.hashed()).hashes == 0).tolist() == is_repeat


def test_slices_respect_size_limit_except_for_single_oversized_items():
    slices = slice_by_size(np.array([3, 3, 4, 50, 0, 9, 2]), 10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_union_sets_uses_smallest_member_as_root(edges):
    roots = np.arange(31)
    union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == label_connected_components(range(31), edges)


def test_sample_respects_row_and_byte_limits_without_truncation_for_any_partitioning(
    spark,
):
    texts = [generate_text(seed, 50) for seed in range(400)]
    corpus = documents(spark, texts)
    samples = [
        collect_labelled_texts(
            df, sample_rows(df.select("doc_id"), "doc_id", 40), max_bytes
        )
        for df, max_bytes in (
            (corpus, 10**9),
            (corpus, 3000),
            (corpus.repartition(3), 3000),
        )
    ]
    assert len(samples[0]) == 40
    assert (
        2500
        < sum(len(text.encode()) for text in samples[1]["text"].to_pylist())
        <= 3000
    )
    assert samples[1] == samples[2]
    assert all(row["text"] == texts[row["doc_id"]] for row in samples[1].to_pylist())
