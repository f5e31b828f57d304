import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm import tokens
from skyledger.llm.queries import TOKENIZER_FILE, token_counts
from skyledger.llm.tokens import count_tokens, load_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    get_executed_plan,
    read_rows,
)

TEXT_FRAGMENTS = [
    *"ab ZΣİ1.'\n\t\r\x00\x1c\x85\u00a0\u0301\u1680\u2003\u3000▁é東🙂",
    " ",
    " ",
]
TEXT_FRAGMENTS += ["'s", "the", "<|endoftext|>", "</s>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_text_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(name))
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def splitting_counter(name):
    return load_counter(
        get_tokenizer_path(name).suffix, get_tokenizer_path(name).read_bytes()
    )


def test_query_matches_reference_tokenizer_on_unsplit_texts(spark, small_dir):
    expected_counts = [
        (row, whole_text_counter(TOKENIZER_FILE)(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    result_df = token_counts(spark, small_dir)
    assert collect_multiset(result_df, "*") == Counter(
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in expected_counts
    )
    assert get_executed_plan(result_df).count("lengths(") == 1
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=400)
@given(TEXTS)
def test_splitting_preserves_token_counts(name, texts):
    assert splitting_counter(name).boundaries
    assert splitting_counter(name).count(pa.array(texts)).tolist() == [
        *map(whole_text_counter(name), texts)
    ]


def test_pieces_are_encoded_only_on_cache_miss(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 6)
    encoded_pieces = []
    counter = tokens.TokenCounter(
        lambda pieces: encoded_pieces.extend(pieces) or [*map(len, pieces)], b" ", False
    )
    assert [counter.count(pa.array(["a bb bb ccc"])).tolist() for _ in range(2)] == [
        [11],
        [11],
    ]
    assert encoded_pieces == ["a", " bb", " ccc", " ccc"]


def test_texts_are_not_split_when_tokens_can_span_whitespace():
    model = {"type": "WordLevel", "vocab": {"?": 0}, "unk_token": "?"}
    counter = load_counter(
        ".json", json.dumps({"version": "1.0", "model": model}).encode()
    )
    assert counter.count(pa.array(["one token only"])).tolist() == [1]
    with pytest.raises(ValueError, match=r"\.json or \.model"):
        load_counter(".txt", b"")


def test_handles_edge_case_and_duplicate_rows_in_small_batches(spark):
    texts = [*EDGE_CASE_TEXTS, "ba de", "ba de"]
    tokenizer_path = str(get_tokenizer_path(TOKENIZER_FILE))
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    reference_counter = whole_text_counter(TOKENIZER_FILE)
    assert collect_multiset(
        count_tokens(
            documents(spark, texts, ids).coalesce(1), tokenizer_path, batch_bytes=16
        ),
        "*",
    ) == Counter(
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in zip(ids, texts)
    )
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8_df = documents(spark, [""]).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert count_tokens(
        invalid_utf8_df, tokenizer_path
    ).first().n_tokens == reference_counter("a\ufffdb")
    assert count_tokens(documents(spark, []), tokenizer_path).collect() == []
