"""Filter URLs with block and allow rules that propagate to aliases, using only DataFrame operations.

Redirects and canonical links group URLs into connected components that serve the same content. Decisions propagate
across each component so that blocked content cannot bypass the filter under another URL.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.components import connected_components
from skymart.llm.frames import literal_table
from skymart.llm.text import lower_ascii
from skymart.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
)
from skymart.operators.joins import broadcast_if_small, skew_aware_join
from skymart.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a domain name, so longer host suffixes never need to be matched.
_MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of (``action``, ``host``, ``path``). Read large blocklists from files."""
    return literal_table(spark, rules, "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``url`` and ``alias_rule`` per row.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest match wins,
    and allow rules win ties. An unmatched URL inherits its verdict from its aliases, with the deciding rule in
    ``alias_rule``: it is blocked if any alias is blocked and none is explicitly allowed, and allowed otherwise.
    Aliases come from ``html`` or from ``redirects`` (columns ``url`` and ``target``) and need not appear in ``pages``.

    A null URL or one without ``://`` has an empty host and path, no rule and no aliases. Null html declares no
    aliases. Duplicate rows are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    url = F.col("url")
    is_page = F.col("row").isNotNull()
    targets = extract_alias_urls(url, F.col("html")).alias("targets")
    # The row ID, made stable by the checkpoint, distinguishes duplicate pages and salts the join for skewed URLs.
    pages = checkpoint(
        pages.select(
            F.monotonically_increasing_id().alias("row"), "page_id", url, targets
        )
    )
    links = pages.select(url, F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select(url, "target"))
    links = links.where(
        (extract_host(url) != "") & (extract_host(F.col("target")) != "")
    )

    linked_urls = links.select(F.explode(F.array("*")).alias("url"))
    all_urls = pages.drop("targets").unionByName(linked_urls, allowMissingColumns=True)
    urls_with_rules = checkpoint(
        _with_alias_root(_with_longest_rule(all_urls, rules), links)
    )
    components = (
        urls_with_rules.groupBy("root")
        .agg(F.max("own"), F.count_if(is_page), F.bool_or(is_page & F.isnull("own")))
        .toDF("root", "inherited", "pages", "has_heirs")
        .where(F.col("inherited").isNotNull() & F.col("has_heirs"))
    )
    return skew_aware_join(
        urls_with_rules.where(is_page),
        components,
        ["root"],
        "pages",
        F.xxhash64("row"),
        "left",
    ).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.col("own.rule").alias("rule"),
        F.when(F.coalesce("own.allows", "inherited.allows", F.lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        url,
        F.when(F.isnull("own"), F.col("inherited.rule")).alias("alias_rule"),
    )


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the decision of the longest matching rule as ``own``, by equi-joining host suffixes to rule hosts.

    Allow decisions sort above block decisions.
    """
    rule_host = lower_ascii(F.col("host"))
    rule_path = F.coalesce("path", F.lit(""))
    decision = F.struct(
        (F.col("action") == ALLOW).alias("allows"),
        F.concat(rule_host, rule_path).alias("rule"),
    )
    valid_rules = (
        rules.where(rule_host != "")
        .select(rule_host, rule_path, decision)
        .toDF("rule_host", "rule_path", "own")
    )

    host = F.col("host")
    label_counts = F.sequence(F.lit(1), F.size(F.split(host, r"\.", _MAX_LABELS)))
    suffix = F.explode(
        F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )
    )
    join_condition = (F.col("suffix") == F.col("rule_host")) & F.col("path").startswith(
        F.col("rule_path")
    )
    return (
        urls.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn("suffix", suffix)
        .join(broadcast_if_small(valid_rules), join_condition, "left")
        .groupBy(*urls.columns)
        .agg(F.max_by("own", F.struct(F.length("own.rule"), "own")).alias("own"))
    )


def _with_alias_root(urls: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the representative URL of each alias component. Relies on Spark to split skewed join keys."""
    roots = connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )
    joined = urls.withColumn("node", normalize_url(F.col("url"))).join(
        broadcast_if_small(roots), "node", "left"
    )
    return joined.select(*urls.columns, F.coalesce("root", "node").alias("root"))
