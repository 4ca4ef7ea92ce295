from __future__ import annotations

import random
import re

import pytest

from tests.llm.samples import read_parquet_rows, with_conflicting_columns, write_corpus
from tests.support import make_df, collect_sorted
from tillhouse.llm import corpus, documents, queries, urls

# All sites and pages in this module are synthetic test data.
PAGES = corpus.SCHEMAS["pages"]
RULES = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://example.net",
    "HTTP://A.Example.NET/en/x?to=http://b.org/fr/#c",
    "https://example.net/EN/",
    "https://notexample.net/en/",
    "https://internet/",
    "https://net/",
    "https://user@example.com:80/de/",
    "https://É.example.com/de/\n",
    "https://x.org#/fr/",
    "https://x.org/fr/" + "long/" * 20_000,
]


def expected_rule_match(
    page_id: int, url: str | None, rules: list[tuple] = corpus.URL_RULES
) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in sorted(rules)
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def canonical_link_html(target: str) -> str:
    return f'<head><link href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark, small_dir, tmp_path):
    pages = read_parquet_rows(small_dir, "pages", "page_id", "url", "html")
    pages += [
        (page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS, 10_000)
    ]
    classified_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert collect_sorted(classified_df.drop("alias_group")) == sorted(
        expected_rule_match(page_id, url) for page_id, url, _ in pages
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_handles_host_with_many_duplicate_and_conflicting_rules(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(documents, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    hosts = ["big.test", "a-very-long-name.big.test"]

    def make_random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("aé😀/", k=rng.randint(2, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), make_random_path(5))
        for _ in range(120)
    ]
    rules += [
        *rules[:10],
        ("block", hosts[1], ""),
        ("block", hosts[0], "/aa"),
        ("allow", hosts[0], "/aa"),
    ]
    pages = [
        (
            page_id,
            f"https://{rng.choice([*hosts, 'other.test'])}{make_random_path(7)}",
            None,
        )
        for page_id in range(400)
    ]
    classified_df = urls.classify_urls(
        make_df(spark, PAGES, pages), make_df(spark, RULES, rules)
    )
    assert collect_sorted(classified_df.drop("alias_group")) == [
        expected_rule_match(page_id, url, rules) for page_id, url, _ in pages
    ]


def test_extracts_alias_links_only_from_canonical_and_refresh_tags(spark):
    html_samples = [
        "<LINK REL='Canonical' HREF='../up?a=1&amp;b=2'>",
        '<meta content="0; URL=\'//other.test/\'" http-equiv="Refresh">',
        f"<!-- {canonical_link_html('/comment')} --><script>'{canonical_link_html('/script')}'</script>",
        "<p>text" * 50_000 + canonical_link_html("/late"),
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">',
        canonical_link_html("http://[broken"),
    ]
    links = urls.extract_alias_links(
        make_df(
            spark,
            PAGES,
            [(1, "https://site.test/a/b/c", html) for html in html_samples],
        )
    )
    assert collect_sorted(links.dropna(), "target") == [
        ("https://other.test/",),
        ("https://site.test/a/up?a=1&b=2",),
        ("https://site.test/late",),
    ]


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        (None, "test", "/"),
    ]
    pages = [
        (1, "http://hop0.test/", None),
        (2, "https://www.hop0.test/?utm_source=x#top", None),
        (3, "http://bad.test/ring", canonical_link_html("http://ring.test/")),
        (4, "http://ring.test/", canonical_link_html("http://bad.test/ring")),
        (5, "http://bad.test/copy", canonical_link_html("http://good.test/")),
        (6, "http://good.test/", None),
        (7, "http://friend.test/", canonical_link_html("http://good.test/")),
        (8, "http://hop0.test/?page=2", None),
        (None, None, canonical_link_html("http://bad.test/")),
        (None, None, canonical_link_html("http://bad.test/")),
    ]
    redirect_chain = [f"http://hop{i}.test/" for i in range(12)] + [
        "https://cdn.bad.test/end",
        None,
    ]
    classified_df = urls.classify_urls(
        with_conflicting_columns(
            make_df(spark, PAGES, pages), "host", "address", "verdict", "tag"
        ),
        make_df(spark, RULES, rules),
        make_df(
            spark, "url string, target string", zip(redirect_chain, redirect_chain[1:])
        ),
    )
    assert collect_sorted(classified_df, "page_id", "rule", "verdict") == [
        (1, None, "block"),
        (2, None, "block"),
        (3, "bad.test/", "block"),
        (4, None, "block"),
        (5, "bad.test/", "block"),
        (6, "good.test/", "allow"),
        (7, None, "allow"),
        (8, None, "allow"),
        (None, None, "allow"),
        (None, None, "allow"),
    ]


def test_handles_empty_rules_and_empty_pages(spark, tmp_path):
    classified_df = urls.classify_urls(
        make_df(spark, PAGES, [(1, "http://a.net/", "")]), make_df(spark, RULES, [])
    )
    assert collect_sorted(classified_df, "rule", "verdict") == [(None, "allow")]
    assert queries.url_verdicts(spark, write_corpus(tmp_path)).collect() == []
