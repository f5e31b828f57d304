"""Column expressions for parsing URLs and the HTML tags that reference them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from skyledger.llm.texts import lower_ascii

# Comments and elements whose content browsers don't treat as active markup. If unclosed, they match to end of input.
INERT_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|textarea)\b.*?(?:</\1\s*>|\z)"
)

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)|^$"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains, up to the DNS limit of 127 labels."""
    return transform(
        sequence(lit(1), least(size(split(host, r"\.")), lit(127))),
        lambda num_labels: call_function(
            "substring_index", host, lit("."), -num_labels
        ),
    )


def normalize_url(url: Column) -> Column:
    """Normalize conventionally equivalent URLs to one canonical form; null for a URL without a host.

    Strips the scheme, user info, default port, ``www.``, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return concat(
        nullif(host, lit("")),
        regexp_replace(extract_path(url), "/$", ""),
        lit("?"),
        query,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?$", "$0/"), lit("/([^/]*)")
    )
    return aggregate(segments, lit(""), apply_segment)


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` (RFC 3986, section 5.2)."""
    origin = regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    base_dir = when(href.startswith("/"), "").otherwise(
        concat(regexp_replace(extract_path(base_url), "/[^/]*$", ""), lit("/"))
    )
    path, suffix = (
        regexp_extract(href, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(substring_index(origin, "//", 1), href))
        .when(href.startswith("?"), concat(origin, extract_path(base_url), href))
        .when(path == "", concat(substring_index(base_url, "#", 1), href))
        .otherwise(concat(origin, _remove_dot_segments(concat(base_dir, path)), suffix))
    )


def find_first_tag(html: Column, tag_name: str, attribute: str, value: str) -> Column:
    """Return the first ``tag_name`` start tag whose ``attribute`` matches ``value``, ignoring case; empty if none."""
    return regexp_extract(
        html,
        rf"""(?i)<{tag_name}(?=[^<>]*?\s{attribute}\s*=\s*["']?\s*{value}["'\s/>])[^<>]*""",
        0,
    )


def extract_attribute(tag: Column, attribute: str) -> Column:
    """Extract the trimmed value of a quoted or unquoted tag attribute; empty if it is missing."""
    value = regexp_extract(
        tag, rf"""(?is)\s{attribute}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1
    )
    return replace(btrim(value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))
