"""Bayesian language identification for web pages, based on their text, markup and URL.

    posterior  ∝  P(text | language) · P(declared language | language) · P(language | host)

The text likelihood is naive Bayes on character trigrams. The other two factors are estimated from the pages themselves
by summing their text-based soft votes in grouped aggregations. Priors are smoothed hierarchically: host towards domain,
domain towards top-level domain (TLD), and TLD towards the crawl-wide distribution and the language of its country. Each
level excludes the votes of the level below, so no text is counted twice. The text likelihood dominates for long texts,
while the other factors decide for short or empty ones.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from skyledger.llm.addresses import (
    INERT_MARKUP,
    extract_attribute,
    find_first_tag,
    extract_host,
)
from skyledger.llm.arrays import softmax
from skyledger.llm.batches import slice_by_bytes, map_texts
from skyledger.llm.texts import sanitize_text
from skyledger.llm.words import LETTERS, Features, split_words
from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
NGRAM = 3

# Pseudo-count, in pages, for smoothing each level towards its parent and each declaration towards its assumed rate.
SMOOTHING_PAGES = 5.0
DECLARED_LANGUAGE_ACCURACY = 0.9
# Share of a TLD's prior assigned to its country's language before any page is observed.
COUNTRY_SHARE = 0.7

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BOILERPLATE = r"(?is)<(nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"
_CHARACTER_REFERENCE = re.compile("&#?[0-9A-Za-z]{1,32};")
_DOMAIN = r"(?:^|\.)([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of every trigram bucket in each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def _primary_subtag(tag: Column | str) -> Column:
    return nullif(
        lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), lit("")
    )


def _extract_trigrams(texts: pa.Array) -> Iterator[Features]:
    return split_words(pc.utf8_lower(texts), LETTERS).character_ngrams([NGRAM])


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
    for batch in batches:
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for chunk in slice_by_bytes(batch["text"]):
            for trigrams in _extract_trigrams(batch["text"][chunk]):
                np.add.at(
                    counts,
                    np.repeat(language_ids[chunk] << BUCKET_BITS, trigrams.counts)
                    | trigrams.buckets(BUCKET_BITS),
                    1,
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "times": counts[cells]})


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a trigram model on each row's full ``text``, labelled by ``lang``, a tag such as ``de`` or ``pt-BR``.

    Rows without a valid tag are ignored. If no row has one, the model's only language is ``und``.
    """
    normalized = documents.select(
        _primary_subtag("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    labelled = normalized.dropna(subset="lang")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().collect()
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{len(languages)} languages are more than the {MAX_LANGUAGES} that one model can hold"
        )
    partition_counts = labelled.mapInArrow(
        partial(_count_trigrams, languages=languages), "cell bigint, times bigint"
    )
    total_counts = (
        partition_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )

    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["times"].to_numpy()
    # Use the same probability floor for all languages, so unseen trigrams don't favour the one with the least text.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def _decode_character_references(texts: pa.Array) -> pa.Array:
    """Decode HTML character references for letters and combining marks, and replace all others with spaces.

    Pages in legacy encodings use references for accented characters and even entire scripts.
    """

    def decode_reference(match: re.Match) -> str:
        decoded = unescape(match[0])
        return (
            decoded
            if decoded and category(decoded[0])[0] in "LM" and decoded[-1] != ";"
            else " "
        )

    has_reference = pc.match_substring_regex(texts, _CHARACTER_REFERENCE.pattern)
    decoded_texts = [
        _CHARACTER_REFERENCE.sub(decode_reference, text)
        for text in texts.filter(has_reference).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, has_reference, pa.array(decoded_texts, texts.type)
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, declared language and ``vote`` (normalized text likelihoods, or zeros without text)."""
    log_probabilities = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def compute_votes(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(texts), len(log_probabilities.value)))
        for trigrams in _extract_trigrams(_decode_character_references(texts)):
            log_likelihoods += trigrams.totals(log_probabilities.value)
        # Each character appears in three trigrams but should count as evidence only once.
        votes = softmax(log_likelihoods / NGRAM) * log_likelihoods.any(
            axis=1, keepdims=True
        )
        return pa.ListArray.from_arrays(
            np.arange(0, votes.size + 1, votes.shape[1]), votes.ravel()
        )

    html = col("html")
    html_tag = regexp_extract(html, r"(?i)<html\s[^<>]*", 0)
    content_language = extract_attribute(
        find_first_tag(html, "meta", "http-equiv", "content-language"), "content"
    )
    return pages.select(
        "page_id",
        regexp_replace(extract_host(col("url")), r"^.*@|\.?(?::[0-9]*)?$", "").alias(
            "host"
        ),
        regexp_replace("html", INERT_MARKUP, " ").alias("html"),
    ).select(
        "page_id",
        "host",
        coalesce(
            _primary_subtag(extract_attribute(html_tag, "(?:xml:)?lang")),
            _primary_subtag(content_language),
        ).alias("declared"),
        map_texts(
            regexp_replace(html, _BOILERPLATE, " "), compute_votes, "array<double>"
        ).alias("vote"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _l1_normalize(values: Column) -> Column:
    # Wrap each expression in a single-element array so it is evaluated once rather than at every use.
    def normalize(vector: Column) -> Column:
        return transform(
            array(_array_sum(vector)),
            lambda total: transform(vector, lambda value: value / total),
        )[0]

    return transform(array(values), normalize)[0]


def _smooth_votes(
    prior: Column | str, votes: Column | str, own_votes: Column | str
) -> Column:
    """Return the leave-one-out language distribution (``votes`` minus ``own_votes``), smoothed towards ``prior``."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _l1_normalize(
        zip_with(
            other_votes, prior, lambda count, share: count + SMOOTHING_PAGES * share
        )
    )


def _sum_votes(df: DataFrame, keys: list[str], languages: list[str]) -> DataFrame:
    sums = [F.sum(col("vote")[i]) for i in range(len(languages))]
    return materialize(df.groupBy(keys).agg(array(*sums).alias("vote")))


def _country_prior(
    suffix: Column, languages: list[str], crawl_shares: Column
) -> Column:
    suffix_matches = [
        suffix.isin(COUNTRY_SUFFIXES.get(language, "").split())
        for language in languages
    ]
    country_weights = array(
        *[when(is_match, COUNTRY_SHARE).otherwise(0.0) for is_match in suffix_matches]
    )
    return _l1_normalize(
        zip_with(
            crawl_shares,
            country_weights,
            lambda share, weight: share * (1 - COUNTRY_SHARE) + weight,
        )
    )


def _host_priors(
    signals: DataFrame, languages: list[str], crawl_votes: np.ndarray
) -> DataFrame:
    """Return each ``host`` with its summed page votes (``group_votes``) and a ``prior`` based on all other pages."""
    domain = coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host")
    signals_with_domain = signals.withColumns(
        {"domain": domain, "suffix": substring_index("host", ".", -1)}
    )
    host_votes = _sum_votes(
        signals_with_domain, ["suffix", "domain", "host"], languages
    )
    domain_votes = _sum_votes(host_votes, ["suffix", "domain"], languages)

    def materialize_priors(df: DataFrame, key: str, prior: Column) -> DataFrame:
        return materialize(
            df.select(key, col("vote").alias("group_votes"), prior.alias("prior"))
        )

    crawl_shares = _smooth_votes(
        lit([1 / len(languages)] * len(languages)), lit(crawl_votes.tolist()), "vote"
    )
    suffix_votes = _sum_votes(domain_votes, ["suffix"], languages)
    priors = materialize_priors(
        suffix_votes, "suffix", _country_prior(col("suffix"), languages, crawl_shares)
    )
    for level_votes, parent_key, key in (
        (domain_votes, "suffix", "domain"),
        (host_votes, "domain", "host"),
    ):
        priors = materialize_priors(
            skew_safe_left_join(level_votes, priors, parent_key),
            key,
            _smooth_votes("prior", "group_votes", "vote"),
        )
    return priors


def _declaration_likelihoods(
    votes_by_tag: DataFrame, languages: list[str], tagged_page_votes: np.ndarray
) -> DataFrame:
    """Estimate each ``declared`` tag's ``likelihood`` per language. Frequently misused tags carry less weight."""
    likelihoods = []
    for i, language in enumerate(languages):
        assumed_rate = when(
            col("declared") == language, DECLARED_LANGUAGE_ACCURACY
        ).otherwise((1 - DECLARED_LANGUAGE_ACCURACY) / len(languages))
        smoothed_total = float(tagged_page_votes[i]) + SMOOTHING_PAGES
        likelihoods.append(
            (col("vote")[i] + SMOOTHING_PAGES * assumed_rate) / smoothed_total
        )
    return votes_by_tag.dropna(subset="declared").select(
        "declared", array(*likelihoods).alias("likelihood")
    )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Identify the language of each row in ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``language``, its posterior probability as ``confidence``, and the prediction from each signal
    alone: ``text_language`` and ``declared_language`` (null if the page has none) and ``host_language``. A page with
    null or empty HTML is classified by its URL, and all pages without a host are grouped together. Ties are broken
    alphabetically. Duplicate rows are all returned and each contributes a vote. Other columns are ignored.
    """
    languages = model.languages
    signals = materialize(_extract_language_signals(pages, model))
    votes_by_tag = _sum_votes(signals, ["declared"], languages)
    # Safe to collect: there is at most one row per two- or three-letter tag.
    tag_rows = votes_by_tag.collect()
    crawl_votes = sum(
        (np.array(row.vote) for row in tag_rows), np.zeros(len(languages))
    )
    tagged_page_votes = sum(
        (np.array(row.vote) for row in tag_rows if row.declared),
        np.zeros(len(languages)),
    )

    def apply_likelihood(prior: Column, likelihood: Column) -> Column:
        return zip_with(
            prior, coalesce(likelihood, lit([1.0] * len(languages))), lambda x, y: x * y
        )

    def argmax_language(probabilities: Column | str) -> Column:
        return get(
            lit(languages), array_position(probabilities, array_max(probabilities)) - 1
        )

    return (
        skew_safe_left_join(
            signals, _host_priors(signals, languages, crawl_votes), "host"
        )
        .join(
            broadcast(
                _declaration_likelihoods(votes_by_tag, languages, tagged_page_votes)
            ),
            "declared",
            "left",
        )
        .withColumn("prior", _smooth_votes("prior", "group_votes", "vote"))
        .withColumn("vote", when(array_max("vote") > 0, col("vote")))
        .withColumn(
            "posterior",
            _l1_normalize(
                apply_likelihood(
                    apply_likelihood(col("prior"), col("likelihood")), col("vote")
                )
            ),
        )
        .select(
            "page_id",
            argmax_language("posterior").alias("language"),
            array_max("posterior").alias("confidence"),
            argmax_language("vote").alias("text_language"),
            col("declared").alias("declared_language"),
            argmax_language("prior").alias("host_language"),
        )
    )
