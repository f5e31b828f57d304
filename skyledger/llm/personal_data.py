"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text, and again after :mod:`skyledger.llm.transducers` has normalised escapes,
homoglyphs, spelled-out digits and at/dot obfuscation; those matches are mapped back to the original offsets. This takes
one linear-time pass with no shuffle. A vectorised prefilter skips Python processing for texts without PII.
"""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skyledger.llm.batches import map_texts
from skyledger.llm.transducers import (
    DEOBFUSCATION_TRANSDUCERS,
    OBFUSCATION_PREFILTER_PATTERN,
    Transducer,
    apply_transducers,
)

PII_TYPES = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# The greedy patterns above merge adjacent numbers into one match that fails validation. These are length-bounded.
_STRICT_NUMBER_PATTERNS = {
    "card": re.compile(
        r"[0-9](?<![0-9]{2})(?:[0-9]{15,18}|[0-9]{3}(?:-[0-9]{4}){3})(?![0-9])"
    ),
    "phone": re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){7,14}(?=\.? [0-9])"),
}
_PII_PREFILTER_PATTERN = r"@|[0-9](?:[ ().-]*[0-9]){3}|" + OBFUSCATION_PREFILTER_PATTERN
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, searching from the ``@`` because matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()


def _is_valid(pii_type: str, number: str) -> bool:
    if pii_type == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in number.split(".")
        )
    digits = re.sub("[^0-9]", "", number)
    if pii_type == "phone":
        return 8 <= len(digits) <= 15
    luhn_digits = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _find_numbers(text: str, patterns: dict[str, re.Pattern]) -> Iterator[Span]:
    for pii_type, pattern in patterns.items():
        yield from (
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if _is_valid(pii_type, match[0])
        )


def _detect_pii(text: str) -> list[Span]:
    return [*_find_emails(text), *_find_numbers(text, _NUMBER_PATTERNS)]


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS
) -> list[tuple[str, int, int, bool]]:
    """Return (type, start, end, found only after deobfuscation) tuples, ordered by :data:`PII_TYPES`, then offset."""
    plain_spans = set(_detect_pii(text))
    deobfuscated = apply_transducers(text, transducers)
    deobfuscated_spans = _detect_pii(deobfuscated.text) if deobfuscated.history else []
    spans = plain_spans | {
        (pii_type, *deobfuscated.source_span(start, end))
        for pii_type, start, end in deobfuscated_spans
    }
    return [
        (*span, span not in plain_spans)
        for span in sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span))
    ]


def _redact_text(text: str, transducers: Sequence[Transducer]) -> str | None:
    """Return the redacted text, or None if it has no PII. Loops because redacting one match can expose another."""
    result = None
    while spans := [
        *find_pii_spans(text, transducers),
        *_find_numbers(text, _STRICT_NUMBER_PATTERNS),
    ]:
        parts, cursor = [], 0
        for pii_type, start, end, *_ in sorted(
            spans, key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += (text[cursor:start], f"[{pii_type.upper()}]")
            cursor = max(cursor, end)
        result = text = "".join(parts) + text[cursor:]
    return result


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, with None for those that don't match the PII prefilter."""
    skip_mask = ~np.array(pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN))
    return texts.take(pa.array(np.arange(len(texts)), mask=skip_mask)).to_pylist()


def _pair_with_transducers(
    texts: pa.Array,
) -> Iterator[tuple[str | None, Sequence[Transducer]]]:
    """Pair each :func:`_prefilter_texts` result with the transducers to apply, or none if they would be no-ops."""
    obfuscation_flags = pc.match_substring_regex(
        texts, OBFUSCATION_PREFILTER_PATTERN
    ).to_pylist()
    return zip(
        _prefilter_texts(texts),
        (DEOBFUSCATION_TRANSDUCERS if flag else () for flag in obfuscation_flags),
        strict=True,
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` (kind, start, end, disguised) found in its ``text``.

    Offsets are code points in the original text, end exclusive. Each PII type uses leftmost non-overlapping matches.
    IP addresses need octets up to 255, cards 16 to 19 digits that pass the Luhn check, and phone numbers a ``+`` and
    8 to 15 digits. Spans of different types may overlap, as may obfuscated and plain spans. Null and empty texts
    have no spans, duplicate rows are preserved, and other columns are ignored.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_pii_spans(text, transducers) if text else []
                for text, transducers in _pair_with_transducers(texts)
            ],
            _SPANS_TYPE,
        )

    spans = map_texts(
        "text",
        detect_batch,
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and ``[IP]``, keeping all rows and columns.

    Redacts the spans from :func:`find_personal_data`, plus card and phone numbers adjacent to another number.
    Overlapping spans share one placeholder. All other characters and null texts are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text, transducers) if text else None
                for text, transducers in _pair_with_transducers(texts)
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", coalesce(map_texts("text", redact_batch, "string"), "text")
    )
