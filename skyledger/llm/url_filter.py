"""URL allowlist and blocklist filtering, with blocks propagated to aliases. Uses only DataFrame expressions.

Redirects and canonical links form a graph of URL aliases, which is grouped into connected components. A URL that
matches a rule gets that rule's verdict, so an explicit allow always takes precedence. Any other URL is blocked if a rule
blocks one of its aliases, regardless of the rest of the component: linking to an allowed page cannot bypass a block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from skyledger.llm.addresses import (
    INERT_MARKUP,
    normalize_url,
    extract_attribute,
    find_first_tag,
    extract_host,
    host_suffixes,
    extract_path,
    resolve_url,
)
from skyledger.llm.texts import lower_ascii
from skyledger.operators.components import connected_components
from skyledger.operators.joins import skew_safe_left_join
from skyledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def _extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical link and meta refresh tag."""
    canonical = extract_attribute(
        find_first_tag(html, "link", "rel", "canonical"), "href"
    )
    refresh = extract_attribute(
        find_first_tag(html, "meta", "http-equiv", "refresh"), "content"
    )
    redirect = regexp_extract(
        refresh, r"""(?is)^[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?["']?(.*)""", 1
    )
    return F.filter(array(canonical, redirect), lambda href: href != "")


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the resolved ``targets``, the only data needed from the HTML."""
    may_have_targets = col("html").rlike("(?i)canonical|refresh")
    cleaned_pages = pages.select(
        "page_id",
        "url",
        when(may_have_targets, regexp_replace("html", INERT_MARKUP, "")).alias("html"),
    )
    targets = transform(
        _extract_declared_targets(col("html")),
        lambda href: resolve_url(col("url"), href),
    )
    return cleaned_pages.select("page_id", "url", targets.alias("targets"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a rule, with that ``rule`` (host and path) and its ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, and
    ties go to allow. Each URL is checked once per distinct prefix length among its domains' rules rather than once per
    rule, so a single host can have millions of rules.
    """
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        lower_ascii("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    verdicts = materialize(
        rules.groupBy("domain", "prefix").agg(F.min("verdict").alias("verdict"))
    )
    prefix_lengths = materialize(
        verdicts.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths"))
    )

    url = col("url")
    domains = urls.select(
        "url",
        extract_path(url).alias("path"),
        explode(host_suffixes(extract_host(url))).alias("domain"),
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    candidates = skew_safe_left_join(domains, prefix_lengths, "domain").select(
        "url", "domain", explode(prefixes).alias("prefix")
    )
    matches = skew_safe_left_join(candidates, verdicts, "domain", "prefix").dropna(
        subset="verdict"
    )
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-F.length(rule), "verdict", rule.alias("rule")))
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _find_blocked_addresses(links: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``address`` whose component has a blocked URL, with the smallest such URL as ``blocked_alias``."""
    edges = links.select(
        normalize_url(col("url")).alias("a"), normalize_url(col("target")).alias("b")
    )
    components = connected_components(
        edges.filter(col("a") != col("b")).distinct()
    ).toDF("address", "component")
    blocked_by_address = rule_matches.filter(col("verdict") == BLOCK).groupBy(
        normalize_url(col("url")).alias("address")
    )
    directly_blocked = blocked_by_address.agg(F.min("url").alias("blocked_alias"))
    blocked_components = (
        directly_blocked.join(components, "address")
        .groupBy("component")
        .agg(F.min("blocked_alias").alias("blocked_alias"))
    )
    aliases = (
        skew_safe_left_join(components, materialize(blocked_components), "component")
        .dropna()
        .drop("component")
    )
    return aliases.unionByName(
        directly_blocked.join(components, "address", "left_anti")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Aliases come from the pages' canonical links and
    refresh tags, from ``redirects`` (``url``, ``target``), and from URL variants that :func:`normalize_url` merges; they
    need not appear in ``pages``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``
    and ``blocked_alias``, the URL from which a page with no matching rule inherits its block.

    A URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed. Null HTML has no
    links. Rules missing a host or verdict are ignored, and a null path is treated as empty. Duplicate pages are
    preserved, and other columns are ignored.
    """
    pages = materialize(_parse_pages(pages))
    url = col("url")
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            materialize(
                redirects.select("url", resolve_url(url, col("target")).alias("target"))
            )
        )
    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    rule_matches = materialize(match_rules(urls, rules))
    blocked_addresses = materialize(_find_blocked_addresses(links, rule_matches))

    pages_with_rules = materialize(
        skew_safe_left_join(pages.drop("targets"), rule_matches, "url").withColumn(
            "address", normalize_url(url)
        )
    )
    return skew_safe_left_join(pages_with_rules, blocked_addresses, "address").select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce(
            "verdict", when(isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        when(isnull("rule"), col("blocked_alias")).alias("blocked_alias"),
    )
