"""URL filters that follow redirects and canonical links.

A blocked site is often reachable at another address. Addresses connected by redirects or canonical links
are treated as aliases and grouped transitively using connected components. Blocking one alias blocks
the whole group, unless one of its members is explicitly allowed.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import ascii_lower, evaluate_once, join_lookup
from tillhouse.llm.workers import make_arrow_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"

# Mirror prefixes and tracking parameters do not change which page an address refers to.
MIRROR_PREFIX = r"^(?:www|m)\.(?=[^/?.]+\.)"
TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"

_HOST, _PATH_AND_QUERY = r"://([^/?#]*)", r"://[^/?#]*([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `alias_group` for each page (`page_id`, `url`, `html`).

    A rule (`verdict`, `host`, `path`) matches URLs on its host or any subdomain by path prefix.
    The longest match takes precedence, and allow wins ties. A page with no matching rule is blocked if any of
    its aliases is blocked by a rule and none is explicitly allowed. Aliases come from `extract_alias_links`, from
    `redirects` (`url`, `target`) such as a crawl log, and from stripping mirror prefixes and tracking parameters.
    They need not appear in `pages`. `alias_group` is the lexicographically smallest address in the group.

    A URL that is null or lacks `://` is allowed, with an empty host and path and a null rule and group. Null HTML has
    no links. Duplicate rows and ids are preserved. Rules and redirects containing nulls, and extra columns, are ignored.
    """
    page_addresses = materialize(
        pages.select("page_id", extract_address(F.col("url")).alias("address"))
    )
    links = union_all(
        [extract_alias_links(pages), redirects and redirects.select("url", "target")]
    )
    link_edges = links.select(
        extract_address(F.col("url")).alias("address"),
        extract_address(F.col("target")).alias("alias"),
    )
    canonical_edges = page_addresses.select(
        "address", _canonicalize_address(F.col("address")).alias("alias")
    )
    roots = connected_components(link_edges.union(canonical_edges), "address", "alias")

    members = union_all(
        [
            roots.selectExpr("node AS address", "root AS alias_group"),
            roots.selectExpr("root AS address", "root AS alias_group"),
            page_addresses.dropna(subset="address").selectExpr(
                "address", "address AS alias_group"
            ),
        ]
    )
    address_groups = members.groupBy("address").agg(
        F.min("alias_group").alias("alias_group")
    )
    address_rules = materialize(_with_matching_rule(address_groups, rules))
    blocked_groups = (
        address_rules.groupBy("alias_group")
        .agg(F.bool_and(~F.col("allowed")).alias("blocked"))
        .filter("blocked")
    )
    classified = adaptive_skew_join(
        page_addresses,
        adaptive_skew_join(address_rules, blocked_groups, ["alias_group"], "left"),
        ["address"],
        "left",
    )
    address = F.coalesce("address", F.lit(""))
    return classified.select(
        "page_id",
        _address_host(address).alias("host"),
        _address_path(address).alias("path"),
        "rule",
        F.when(F.coalesce(~F.col("allowed"), "blocked"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
        "alias_group",
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return `url` and the absolute `target` of each canonical link and meta refresh tag in the pages' HTML."""
    tags = F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    resolve_udf = make_arrow_udf(pages.sparkSession, _targets, "string")
    page_tags = pages.dropna(subset="url").select(
        "url", F.explode(candidate_tags).alias("tag")
    )
    return page_tags.select("url", resolve_udf("url", "tag").alias("target"))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?`, `#` or the end."""
    return ascii_lower(F.regexp_extract(url, _HOST, 1))


def extract_address(url: Column) -> Column:
    """Extract the host, path and query, which identify a page regardless of scheme and fragment. Null without `://`."""
    return F.when(
        url.contains("://"),
        F.concat(extract_host(url), F.regexp_extract(url, _PATH_AND_QUERY, 1)),
    )


def _address_host(address: Column) -> Column:
    return F.regexp_extract(address, "^[^/?]*", 0)


def _address_path(address: Column) -> Column:
    return F.regexp_extract(address, "^[^/?]*([^?]*)", 1)


def _canonicalize_address(address: Column) -> Column:
    """Strip mirror prefixes and tracking parameters, whether or not the page declares a canonical link."""
    stripped = F.regexp_replace(
        F.regexp_replace(address, MIRROR_PREFIX, ""), TRACKING_PARAMETER, ""
    )
    return F.regexp_replace(stripped, r"[?&]\z", "")


def _with_matching_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each address's longest matching `rule` and its `allowed` flag; both are null if no rule matches.

    Large sites can have many rules, so instead of comparing an address with every rule for its domain, truncate
    its path to each distinct rule path length and join on those prefixes.
    """
    valid_rules = rules.dropna(subset=["host", "path"]).filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    grouped_rules = valid_rules.groupBy(
        ascii_lower(F.col("host")).alias("domain"), "path"
    )
    rules, metrics = materialize_and_measure(
        grouped_rules.agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed")),
        size="count(*)",
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    host = _address_host(F.col("address"))
    suffixes = (
        F.substring_index(host, ".", -n_labels)
        for n_labels in range(1, metrics["labels"] + 1)
    )
    domains = F.array_distinct(F.array(*suffixes))
    path_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    with_domains = join_lookup(
        addresses.withColumn("domain", F.explode(domains)),
        path_lengths,
        ["domain"],
        metrics["size"],
    )
    with_prefixes = with_domains.withColumn(
        "path",
        F.explode_outer(evaluate_once(_address_path(F.col("address")), _path_prefixes)),
    ).drop("lengths")
    candidates = join_lookup(with_prefixes, rules, ["domain", "path"], metrics["size"])
    rule = F.concat("domain", "path")
    match_priority = F.when(
        F.isnotnull("allowed"), F.struct(F.length(rule), "allowed", rule.alias("rule"))
    )
    best_matches = candidates.groupBy(*addresses.columns).agg(
        F.max(match_priority).alias("best")
    )
    return best_matches.select(*addresses.columns, "best.rule", "best.allowed")


def _path_prefixes(path: Column) -> Column:
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length(path))
    return F.transform(prefix_lengths, lambda length: F.left(path, length))


def _targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_tag_target, urls.to_pylist(), tags.to_pylist()), pa.string()
    )


def _resolve_tag_target(url: str, tag: str) -> str | None:
    attributes = {
        name.lower(): html.unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(tag)
    }
    refresh_match = _REFRESH.match(attributes.get("content", ""))
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href", "")
    elif attributes.get("http-equiv", "").lower() == "refresh" and refresh_match:
        target = refresh_match[1]
    else:
        return None
    try:
        return urljoin(url, target.strip())
    except ValueError:
        return None
