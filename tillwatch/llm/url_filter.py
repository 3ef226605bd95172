"""Allow or block pages by URL, and propagate blocks to the aliases of blocked URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import find_component_roots, with_root
from tillwatch.llm.corpus import join_without_broadcast, checkpoint
from tillwatch.llm.urls import address, extract_alias_targets, resolve_link


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate `pages` (`page_id`, `url`, `html`) against `rules` (`host`, `path`, `verdict`).

    Returns `page_id`, `host`, `path`, the directly matched `rule` or null, the `verdict` (allow or
    block) and the `alias_rule` inherited by a page with no direct match.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    and ties resolve to allow. URLs connected by canonical links, meta refresh tags or the crawl's
    `redirects` (`url`, `target`) are aliases. Aliasing is symmetric and transitive, and includes
    URLs that were not crawled. A page with no matching rule is blocked if one of its aliases is
    blocked and none is explicitly allowed.

    A null url or one without `://` has an empty host and path, no rule and no aliases, and is
    allowed. Null html has no links. Every input row gets a result, including duplicates and null
    ids. Rules with no host or an unknown verdict are ignored; a null path matches every path.
    """
    parsed_url = address(F.col("url").cast("string")).alias("address")
    targets = extract_alias_targets(F.col("html").cast("string")).alias("targets")
    parsed_pages = checkpoint(pages.select("page_id", parsed_url, targets), "addresses")
    links = parsed_pages.select("address", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select(parsed_url, "target"))
    # The explode blocks predicate pushdown, so each link is resolved only once.
    resolved_target = F.explode(
        F.array(resolve_link(F.col("address"), F.col("target")))
    )
    edges = links.select(F.col("address").alias("src"), resolved_target.alias("dst"))
    edges = checkpoint(
        edges.where("src.host != '' AND dst.host != '' AND src != dst"), "aliases"
    )
    roots = find_component_roots(edges)

    all_urls = (
        parsed_pages.select("address")
        .union(edges.select("src"))
        .union(edges.select("dst"))
    )
    matched_rules = checkpoint(_match_best_rules(all_urls, rules), "rulings")
    component_rules = (
        with_root(matched_rules, roots, "address", "component")
        .groupBy("component")
        .agg(F.max(F.struct("own.allows", "own.rule")).alias("inherited"))
    )
    pages_with_rules = with_root(
        join_without_broadcast(parsed_pages, matched_rules, "address"),
        roots,
        "address",
        "component",
    )
    is_allowed = F.coalesce("own.allows", "inherited.allows", F.lit(True))
    return join_without_broadcast(
        pages_with_rules, component_rules, "component"
    ).select(
        "page_id",
        "address.host",
        "address.path",
        "own.rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        F.when(F.isnull("own"), F.col("inherited.rule")).alias("alias_rule"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each URL that matches at least one.

    The join key is the host suffix, so even millions of rules need no broadcast.
    """
    valid_rules = rules.where("host != '' AND verdict IN ('allow', 'block')").select(
        address(F.concat(F.lit("://"), "host"))["host"].alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("verdict") == "allow").alias("allows"),
    )

    def count_host_labels(host_col: str) -> Column:
        return F.size(F.split(host_col, r"\."))

    max_depth = valid_rules.agg(F.max(count_host_labels("suffix"))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(count_host_labels("address.host"), F.lit(max_depth))
    )
    rule = F.concat("suffix", "prefix")
    return (
        urls.select("address", F.explode(depths).alias("depth"))
        .selectExpr("address", "substring_index(address.host, '.', -depth) AS suffix")
        .join(valid_rules, "suffix")
        .where(F.startswith("address.path", "prefix"))
        .groupBy("address")
        .agg(F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias("own"))
    )
