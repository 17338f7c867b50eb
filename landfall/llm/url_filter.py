"""URL allowlist and blocklist rules, with blocks propagated to all aliases of a page."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import ascii_lower, coalesce_to_empty
from landfall.llm.url_aliases import extract_url_aliases
from landfall.operators.components import connected_components
from landfall.runtime import materialize, create_local_df

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of ``rule`` and ``verdict``, from rules written as host and path: ``example.com/en/``."""
    rows = [*((rule, "allow") for rule in allow), *((rule, "block") for rule in block)]
    return create_local_df(spark, rows, "rule STRING, verdict STRING")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for every page.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match takes precedence, and allow rules win ties. ``rules`` is a DataFrame as built by `build_url_rules`.
    It may cover any number of hosts, but the rules for one host must fit in a single row.

    URLs are aliases if they are connected, in either direction, by canonical links, meta refreshes or
    ``redirects`` (a crawler's table of ``url`` and ``target``); scheme and fragment are ignored. A page
    with no matching rule is blocked if any alias is blocked, crawled or not, and allowed otherwise.
    ``blocked_alias`` is the first blocked alias in sort order. An explicitly allowed page stays allowed.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Pages are
    scanned in full regardless of length. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input produces empty output.
    """
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = links.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    )
    aliases = connected_components(edges).withColumnRenamed("node", "address")

    domain_rules = materialize(_group_rules_by_domain(rules))
    blocked = _apply_url_rules(aliases, domain_rules).filter("verdict = 'block'")
    blocked_components = materialize(
        blocked.groupBy("component").agg(F.min("address").alias("blocked_alias"))
    )
    blocked_urls = materialize(
        aliases.join(blocked_components, "component").select("address", "blocked_alias")
    )

    page_urls = pages.select("page_id", _normalize_url("url").alias("address"))
    classified = _apply_url_rules(page_urls, domain_rules).join(
        blocked_urls, "address", "left"
    )
    verdict = F.expr(
        "nvl(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict"
    )
    return classified.select(
        "page_id", "host", "path", "rule", verdict, "blocked_alias"
    )


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if the URL has no ``://``."""
    host, path, query = (
        F.regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.when(
        F.col(url_col).contains("://"), F.concat(ascii_lower(host), path, query)
    )


def _host_and_path(url_col: str) -> list[Column]:
    parts = (
        F.regexp_extract(coalesce_to_empty(url_col), r"([^/?]*)([^?]*)", group)
        for group in (1, 2)
    )
    return [part.alias(name) for part, name in zip(parts, ("host", "path"))]


def _group_rules_by_domain(rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``domain`` as structs, where the smallest takes precedence."""
    host, prefix = _host_and_path("rule")
    domain = ascii_lower(host)
    valid = F.when(F.col("verdict").isin("allow", "block"), F.col("verdict"))
    verdict = valid.otherwise(
        F.raise_error("The verdict of a rule must be allow or block")
    ).alias("verdict")
    rule = F.concat(domain, prefix)
    ranked = F.struct(
        (-F.length(rule)).alias("brevity"), verdict, rule.alias("rule"), prefix
    )
    return (
        rules.filter(host != "")
        .groupBy(domain.alias("domain"))
        .agg(F.collect_set(ranked).alias("rules"))
    )


def _apply_url_rules(urls: DataFrame, domain_rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the best matching ``rule`` and ``verdict``, if any, for each ``address``.

    Each host is joined on its domain suffixes, up to the maximum number of labels in any rule.
    No shuffle is needed when the rules are small enough for Spark to broadcast.
    """
    max_labels = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    best_match = F.array_min(
        F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
    )
    df = urls.select("*", *_host_and_path("address"), F.lit(None).alias("ruling"))
    for n_labels in range(1, max_labels + 1):
        df = df.withColumn("domain", F.substring_index("host", ".", -n_labels))
        df = df.join(domain_rules, "domain", "left").withColumn(
            "ruling", F.least("ruling", best_match)
        )
        df = df.drop("domain", "rules")
    return df.select("*", "ruling.rule", "ruling.verdict")
