"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.personal_data import (
    PII_TYPES,
    _prefilter_texts,
    find_personal_data,
    find_pii_spans,
    redact_personal_data,
)
from skyledger.llm.queries import personal_data_spans
from skyledger.llm.transducers import OBFUSCATION_PREFILTER_PATTERN, apply_transducers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_multiset,
    documents,
    get_executed_plan,
    read_rows,
)

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-+ ()01é🙂\u200b５о",
    "255",
    "256",
    "1.2",
    "b.com",
    "a@b.c",
    "+1 555",
    CARD_NUMBER,
    "4111 1111",
]
TEXT_FRAGMENTS += [
    "com",
    "one",
    " two",
    " at ",
    " dot ",
    "[at]",
    " (dot) ",
    " . ",
    "plus ",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
OBFUSCATED_FRAGMENTS = [
    "&#64;",
    "&#x2E;",
    "&#1;",
    "&#xD800;",
    "%40",
    "AT",
    " AT ",
    "DOT",
    "-at-",
    "-dot-",
    *"Ol",
    "triple ",
]
OBFUSCATED_FRAGMENTS += [" poınt ", "FİVE ", "ſix "]
OBFUSCATED_TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=14
).map("".join)


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def compute_expected_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_query_matches_reference_regexes_on_unobfuscated_text(spark, medium_dir):
    expected = Counter()
    for row in read_rows(medium_dir, "documents"):
        spans = compute_expected_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        expected[
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        ] += 1
    result_df = personal_data_spans(spark, medium_dir)
    assert collect_multiset(result_df, "*") == expected
    assert get_executed_plan(result_df).count("in_batches(") == 1
    assert "Exchange" not in get_executed_plan(result_df)


@settings(max_examples=1500)
@given(TEXTS)
def test_unobfuscated_spans_are_detected_and_pass_prefilter(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == compute_expected_spans(text)
    assert not spans or _prefilter_texts(pa.array(["é", text])[1:]) == [text]


@settings(max_examples=1500)
@given(OBFUSCATED_TEXTS)
def test_obfuscation_triggers_prefilter_and_preserves_unobfuscated_spans(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == compute_expected_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert (
        not apply_transducers(text).history
        or pc.match_substring_regex(text, OBFUSCATION_PREFILTER_PATTERN).as_py()
    )


@settings(max_examples=300)
@given(TEXTS)
def test_normalized_characters_map_to_source_offsets_in_order(text):
    normalized = apply_transducers(text)
    source_spans = [
        normalized.source_span(i, i + 1) for i in range(len(normalized.text))
    ]
    offsets = [0, *(offset for span in source_spans for offset in span), len(text)]
    assert offsets == sorted(offsets)
    for character, (start, end) in zip(normalized.text, source_spans, strict=True):
        if character == "0":
            assert text[start:end] in ("0", "\N{CYRILLIC SMALL LETTER O}")
        else:
            assert text[start:end] == character or (
                start < end and character in "@.+125o"
            )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)mail.example(DOT)org"),
        ("email", "jo dot doe at mail dot example dot net"),
        ("email", "jo_at_example_dot_de"),
        ("email", "jo @ example . com"),
        ("email", "јо＠ехаmрlе．соm"),
        ("email", "j\u200bo@exam\u00adple.com"),
        ("email", "jo  [at]  example  [dot]  org"),
        ("email", "jo-at-my-example-dot-org"),
        ("email", "joATexampleDOTorg"),
        ("email", "jo@example poınt fr"),
        ("email", "jo AT example.org"),
        ("email", "&#106;&#x6F;&commat;example&#46;or&#103;"),
        ("email", "jo&#65312;example.org"),
        ("email", "jo%40example%2Eorg"),
        ("ip", "l92.l68.1O.1O"),
        ("ip", "192[.]168[.]0[.]1"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("ip", "١٠.٠.٠.١"),
        ("card", "４１１１\u00a0１１１１\u2013１１１１ 𝟏𝟏𝟏𝟏"),
        ("card", "Four " + "one-" * 14 + "оne"),
        ("card", "4lll 1111 I111 111l"),
        ("card", "four" + " triple one" * 5),
        ("phone", "+49 3O 1234 567O"),
        ("phone", "+44 double two 1234 five double-six"),
        ("phone", "+49 30 five 123 678"),
        ("phone", "+1 555 zero one two, three four five six"),
        ("phone", "plus vier neun drei null eins zwei drei vier fünf"),
    ],
)
def test_obfuscated_identifier_maps_to_exact_source_span(kind, disguised):
    prefix = "🙂 two two\u200b x [dot] y: "
    assert find_pii_spans(f"{prefix}{disguised}; end") == [
        (kind, len(prefix), len(prefix + disguised), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Available at example.com",
        "AVAILABLE AT example.com",
        "At one point we met at the dot printer",
        "one two three",
        "999 dot 1 dot 1 dot 1",
        "A stay-at-home.org polka-dot-dress",
        "xkATq3.Zm9v",
        "Up +1 234 567 I think, or +1 234 567 one day",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_pii_spans(text) == []


def test_scans_edge_case_and_adversarial_texts_without_truncation(spark):
    adversarial_texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "0" * 5000 + "1.2.3.4",
        "+1" + " " * 10**6,
    ]
    adversarial_texts += [
        "a at " * 10**5 + "@",
        "one " * 10**5,
        "1l" * 10**5 + "x",
        "aAT" * 10**5,
        "a-at-" * 10**4 + "@",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *adversarial_texts,
        f"{VERY_LONG_TEXT} jo [at] example.com",
    ]
    rows = find_personal_data(documents(spark, texts, [None] * len(texts))).collect()
    assert len(rows) == len(texts)
    assert {
        i: [*map(tuple, row.spans)] for i, row in enumerate(rows) if row.spans != []
    } == {
        len(EDGE_CASE_TEXTS) + 2: [("ip", 0, 5007, False)],
        len(texts) - 1: [("email", len(VERY_LONG_TEXT) + 1, len(texts[-1]), True)],
    }


def test_redaction_replaces_only_identifiers(spark):
    cases = {
        **{text: text for text in [*EDGE_CASE_TEXTS, "Version 2.0 оf ５ parts"]},
        "🙂 jo dot doe@example.com, +1 (555) 010-0199.": "🙂 [EMAIL], [PHONE].",
        f"10.0.0.173 {CARD_NUMBER} {CARD_NUMBER}": "[IP] [CARD] [CARD]",
        f"+1 (555) 010-0199 {CARD_NUMBER}": "[PHONE] [CARD]",
        "R&#38;D: jo&#64;example.com, 10l": "R&#38;D: [EMAIL], 10l",
    }
    corpus_df = documents(spark, list(cases))
    redacted_df = redact_personal_data(corpus_df)
    assert [row.text for row in redacted_df.collect()] == list(cases.values())
    assert redacted_df.drop("text").collect() == corpus_df.drop("text").collect()
    assert find_personal_data(documents(spark, [])).collect() == []
