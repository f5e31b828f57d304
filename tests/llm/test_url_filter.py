import re
from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from skyledger.llm.addresses import resolve_url
from skyledger.llm.queries import URL_RULES, url_rules, url_verdicts
from skyledger.llm.url_filter import classify_urls
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    collect_multiset,
    by_id,
    create_dataframe,
    read_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
RULE_SCHEMA = "host string, path string, verdict string"
BLOCKED_URL = "https://bad.test/x"


def plain_rule(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    domain, prefix, verdict = max(
        matching_rules,
        key=lambda rule: len(rule[0] + rule[1]),
        default=("", "", "allow"),
    )
    return host, path, domain + prefix or None, verdict


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def test_query_matches_brute_force(spark, medium_dir):
    expected = Counter(
        (row["page_id"], *plain_rule(row["url"]), None)
        for row in read_rows(medium_dir, "pages")
    )
    assert collect_multiset(url_verdicts(spark, medium_dir), "*") == expected


def test_edge_case_and_duplicate_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "http://a.org?q=/es/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/en/12#/x",
        "http://example.org/EN/1",
        "http://myexample.org/es/",
    ]
    urls += ["http://É.com/de/\n"]
    urls += [
        "http://a.com:81/de/",
        "x?u=a://b.com/fr/://c",
        "http://" + "a." * 5000 + "com/de/" + "p" * 10**5,
    ] * 2
    rows = [(None, url, None) for url in urls]
    classified_df = classify_urls(
        with_clashing_columns(create_dataframe(spark, rows, PAGE_SCHEMA)),
        url_rules(spark),
    )
    assert collect_multiset(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter(map(plain_rule, urls))


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    blocked = [
        ("http://a.test/1", make_canonical_link(BLOCKED_URL)),
        ("http://a.test/sub/2", "<META content='0; URL=../1' HTTP-EQUIV=Refresh>"),
        ("https://www.a.test:443/1/?utm_source=feed#top", None),
        (
            "http://b.test/",
            f"<p>{VERY_LONG_TEXT}</p><link href=//a.test/1 rel=canonical>",
        ),
        ("http://hop.test/0", ""),
        ("http://pointed-at.test/?a=1&b=2", ""),
        ("http://beyond.test/", make_canonical_link("http://good.test/")),
    ]
    allowed = [
        ("http://good.test/", make_canonical_link(BLOCKED_URL)),
        ("http://bad.test/open", ""),
        ("http://tie.test/", ""),
        (
            "http://a.test/1?page=2",
            f'<link rel="stylesheet" href="{BLOCKED_URL}"><a href="{BLOCKED_URL}">canonical</a>',
        ),
        (
            "http://c.test/",
            f"<!-- {make_canonical_link(BLOCKED_URL)} --><script>'{make_canonical_link(BLOCKED_URL)}'</script>",
        ),
        (
            "http://d.test/",
            make_canonical_link("http://e.test/")
            + '<meta http-equiv="refresh" content="30">',
        ),
        ("http://e.test/", make_canonical_link("http://d.test/")),
        (None, make_canonical_link(BLOCKED_URL)),
    ]
    pages = [
        *blocked,
        *allowed,
        (BLOCKED_URL, make_canonical_link("http://pointed-at.test/?a=1&amp;b=2")),
    ]
    redirects = [(f"http://hop.test/{hop}", str(hop + 1)) for hop in range(12)] + [
        ("http://hop.test/12", BLOCKED_URL),
        (None, None),
    ]
    rules = [
        ("BAD.test", None, "block"),
        ("bad.test", "/open", "allow"),
        ("good.test", "/", "allow"),
    ]
    rules += [
        (None, "/", "block"),
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
        ("test", "/", None),
    ]
    classified_df = classify_urls(
        create_dataframe(
            spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
        ),
        create_dataframe(spark, rules, RULE_SCHEMA),
        create_dataframe(spark, redirects, "url string, target string"),
    )
    verdicts = [
        (row["verdict"], row["blocked_alias"])
        for _, row in sorted(by_id(classified_df).items())
    ]
    assert verdicts == [("block", BLOCKED_URL)] * len(blocked) + [
        ("allow", None)
    ] * len(allowed) + [("block", None)]


def test_resolve_url_matches_urljoin(spark):
    hrefs = ["g", "./g", "g/", "/g", "//h/g", "?y", "g?y/../x", "#s", ""]
    hrefs += [".", "..", "../g", "../../../g", "https://o/p"]
    pairs = [
        (base, href)
        for base in ("http://a/b/c/d?q", "http://a", "https://a/b/")
        for href in hrefs
    ]
    resolved_df = create_dataframe(spark, pairs, "base string, href string").select(
        resolve_url(col("base"), col("href"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_dataframe(spark, [], PAGE_SCHEMA), url_rules(spark)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_dataframe(spark, [(1, BLOCKED_URL, "")], PAGE_SCHEMA),
            create_dataframe(spark, [], RULE_SCHEMA),
        )
        .first()
        .verdict
        == "allow"
    )
