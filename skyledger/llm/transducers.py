"""Deobfuscate identifiers in text while tracking character offsets in the source.

A transducer scans a text and yields the spans to replace, from left to right. :func:`apply_transducers` runs several in
sequence and records their edits, so that any span of the output can be mapped back to the source text.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Cyrillic, Greek and Turkish letters and some symbols, paired by position with their ASCII lookalikes.
_CONFUSABLES = (
    "АВСЕНІЈКМОРЅТХУасԁеһіјорԛѕԝхуΑΒΕΗΙΚΜΝΟΡΤΧΥΖαικορυνİı。｡−",
    "ABCEHIJKMOPSTXYacdehijopqswxyABEHIKMNOPTXYZaikopuvIi..-",
)

# Latin letters used as substitutes for digits.
_DIGIT_LETTERS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# Spelled-out forms of "@" and "." in the same languages.
_AT = "at|arobase|arroba"
_DOT = "dot|punkt|point|punto"


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    return {"Cf": "", "Pd": "-"}.get(category, unicodedata.normalize("NFKC", character))


def _character_class(characters: Sequence[str]) -> str:
    runs = (
        [*run]
        for _, run in groupby(
            enumerate(sorted(characters)), lambda entry: ord(entry[1]) - entry[0]
        )
    )
    return "[" + "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs) + "]"


# Digits of all scripts, dashes, invisible characters, and fullwidth, bold or circled forms of single ASCII characters.
_NORMALIZATION_MAP = {
    character: plain
    for character in map(chr, range(0x80, 0x20000))
    if len(plain := _normalize_character(character)) <= 1 and plain.isascii()
} | dict(zip(*_CONFUSABLES, strict=True))

_ESCAPE = re.compile(
    r"(?i:&#(?:[0-9]{1,7}|x[0-9a-f]{1,6});|%(?:40|2[be]))|&(?:commat|period|plus|nbsp|shy);"
)
_HOMOGLYPH = re.compile(_character_class(_NORMALIZATION_MAP))
_LETTERS = "".join(_DIGIT_LETTERS)
_LETTER_BESIDE_DIGIT = f"[0-9][{_LETTERS}]|[{_LETTERS}][0-9]"
_LETTERED_NUMBER = re.compile(
    rf"\b(?=[0-9]*+[{_LETTERS}])(?=[{_LETTERS}]*+[0-9])[0-9{_LETTERS}]++\b"
)

_DIGIT_NAME_ALTERNATION = "|".join(_NAME_TO_DIGIT)
_REPEAT_ALTERNATION = "|".join(_REPEAT_COUNTS)
_DIGIT_NAME = re.compile(
    rf"\b(?:({_REPEAT_ALTERNATION})[ -])?(plus|{_DIGIT_NAME_ALTERNATION})\b(?:[ ,-]+(?=\w))?",
    re.IGNORECASE,
)
_NEXT_NAME = rf"[ ,.0-9-]{{1,24}}\b(?:(?:{_REPEAT_ALTERNATION})[ -])?(?:{_DIGIT_NAME_ALTERNATION})\b"
_SPELLED_NUMBER = re.compile(
    rf"\b(?:(?:plus )?(?:{_REPEAT_ALTERNATION}|{_DIGIT_NAME_ALTERNATION})\b(?:{_NEXT_NAME})++|(?<=[0-9][ .-])(?:{_DIGIT_NAME_ALTERNATION})(?=[ .-][0-9]))",
    re.IGNORECASE,
)

_BRACKETED = r" {{0,3}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,3}}"
_MARKED_AT = _BRACKETED.format(f"{_AT}|@") + f"|_(?:{_AT})_| @ "
_SPELLED_DOT = (
    _BRACKETED.format(rf"{_DOT}|\.") + f"|_(?:{_DOT})_|-(?:{_DOT})-| (?:{_DOT}) "
)
# A bare "at" is a common word. To avoid false positives, match it only before a domain whose last dot is also
# obfuscated, or when it is uppercase between a lowercase local part and domain.
_TLDS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|us|ca|au|ch|de|fr|es|nl|pl|ru|br|cn|jp"
)
_DOMAIN_LABELS = rf"(?:(?!-(?:{_DOT})-)[a-z0-9.-]){{1,63}}+"
_BARE_AT = rf"(?: (?:{_AT}) |-(?:{_AT})-)(?=(?:{_DOMAIN_LABELS}(?:{_SPELLED_DOT})){{1,4}}(?:{_TLDS})\b)"
_CAPITAL_AT = rf"(?-i:(?<=[a-z0-9])(?:AT| AT )(?=(?:[a-z0-9-]{{1,63}}+(?:DOT|\.)){{1,4}}(?:{_TLDS})\b))"
_OTHER_DOT = r"(?-i: \. (?![A-Z])|(?<=[a-z0-9])DOT(?=[a-z0-9]))"
_OBFUSCATED_SEPARATOR = re.compile(
    rf"(?<=\w)(?=[ \[({{<_-]|(?-i:[AD]))(?:({_MARKED_AT}|{_BARE_AT}|{_CAPITAL_AT})|{_SPELLED_DOT}|{_OTHER_DOT})(?=\w)",
    re.IGNORECASE,
)

# RE2-compatible prefilter that matches any text a transducer would modify.
OBFUSCATION_PREFILTER_PATTERN = "|".join(
    [
        _ESCAPE.pattern,
        _HOMOGLYPH.pattern,
        rf"(?i:{_MARKED_AT}|{_SPELLED_DOT})| \. |[a-z0-9](?:AT| AT |DOT)[a-z0-9]",
        _LETTER_BESIDE_DIGIT,
        f"(?i:(?:{_REPEAT_ALTERNATION}|{_DIGIT_NAME_ALTERNATION})[ ,.0-9-]+(?:{_DIGIT_NAME_ALTERNATION})|[0-9][ .-](?:{_DIGIT_NAME_ALTERNATION})[ .-][0-9])",
    ]
)


def decode_escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references and percent-encoded ``@``, ``.`` and ``+``."""
    return (
        (*match.span(), html.unescape(unquote(match[0])))
        for match in _ESCAPE.finditer(text)
    )


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs to ASCII and remove invisible characters."""
    return (
        (*match.span(), _NORMALIZATION_MAP[match[0]])
        for match in _HOMOGLYPH.finditer(text)
    )


def restore_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``_at_``, `` dot ``, ``DOT`` and similar between two words with ``@`` or ``.``."""
    return (
        (*match.span(), "@" if match[1] else ".")
        for match in _OBFUSCATED_SEPARATOR.finditer(text)
    )


def fold_digit_letters(text: str) -> Iterator[Edit]:
    """Replace letters that resemble 0 and 1 with those digits in otherwise numeric tokens."""
    for number_match in _LETTERED_NUMBER.finditer(text):
        indexed_chars = enumerate(number_match[0], number_match.start())
        yield from (
            (offset, offset + 1, _DIGIT_LETTERS[char])
            for offset, char in indexed_chars
            if char in _DIGIT_LETTERS
        )


def restore_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals, expanding "double" and "triple", and a leading "plus" to ``+``.

    An isolated digit name is common in prose, so it is converted only between two digits.
    """
    for number_match in _SPELLED_NUMBER.finditer(text):
        for match in _DIGIT_NAME.finditer(text, *number_match.span()):
            multiplier, name = (word.lower() for word in match.groups(""))
            yield (
                *match.span(),
                (
                    "+"
                    if name == "plus"
                    else _NAME_TO_DIGIT.get(name, match[0])
                    * _REPEAT_COUNTS.get(multiplier, 1)
                ),
            )


DEOBFUSCATION_TRANSDUCERS = (
    decode_escapes,
    fold_homoglyphs,
    restore_signs,
    fold_digit_letters,
    restore_digits,
)


@dataclass(frozen=True)
class RewrittenText:
    """Rewritten ``text`` and the edits of each transducer that changed it, as (new start, new end, old start, old end)."""

    text: str
    history: list[list[tuple[int, int, int, int]]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced ``text[start:end]``, which must be non-empty."""
        for edits in reversed(self.history):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    insertion_index = bisect_right(edits, position, key=itemgetter(0))
    _, new_end, old_start, old_end = (
        edits[insertion_index - 1] if insertion_index else (0, 0, 0, 0)
    )
    source_position = old_end + position - new_end
    return (
        (old_start, old_end)
        if position < new_end
        else (source_position, source_position + 1)
    )


def apply_transducers(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATION_TRANSDUCERS
) -> RewrittenText:
    """Apply the transducers in order and return the rewritten text with its edit history."""
    history = []
    for transducer in transducers:
        segments = []
        edits = []
        input_offset = 0
        output_offset = 0
        for start, end, replacement in transducer(text):
            segments += (text[input_offset:start], replacement)
            output_offset += start - input_offset + len(replacement)
            edits.append((output_offset - len(replacement), output_offset, start, end))
            input_offset = end
        if edits:
            text = "".join(segments) + text[input_offset:]
            history.append(edits)
    return RewrittenText(text, history)
