"""Allow or block web pages by URL rules, falling back to host reputation when no rule matches.

The rules seed the reputation: a host's initial trust is the fraction of its pages that they allow, and its distrust
is the fraction that they block. Trust then propagates along links by personalised PageRank (TrustRank, Gyongyi et al.
2004). Distrust propagates in reverse, to the hosts that link to blocked ones (Anti-TrustRank, Krishnan and Raj 2006).

Pages are reduced to hosts and host links before any shuffle. Joins on hubs and hot hosts go through ``plans.lookup``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.arrays import nested_literal
from logitloom.llm.columns import ascii_lower, null_to_empty
from logitloom.llm.frames import require, unnest_columns, nest_columns
from logitloom.plans.barrier import with_columns_no_pushdown
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.lookup import lookup_join
from logitloom.plans.sizing import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks pages on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame,
    *,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    ``links`` is the output of :func:`build_host_graph`. A page that matches no rule is blocked if its host's distrust
    is at least ``min_distrust`` and more than ``distrust_ratio`` times its trust. A fully blocked host starts with a
    distrust of ``1 - damping``, regardless of graph size. A block rule takes precedence among rules of equal length.
    Trust and distrust are accurate to ``tolerance`` times ``min_distrust``, or to ``tolerance`` if there is no minimum.

    A URL that is null or has no ``://`` gets an empty host and path and zero scores, and is allowed. URLs are never
    truncated. Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, including nulls; any with the same name as a result column is overwritten.
    """
    require(
        all(rule.verdict in (ALLOW, BLOCK) and rule.host for rule in rules),
        "a rule needs a verdict and a host",
    )
    parsed_df = with_columns_no_pushdown(
        nest_columns(pages, url=F.col(url)),
        {"host": extract_host("url"), "path": extract_path("url")},
    )
    with_rule_df = parsed_df.withColumn("fit", _longest_matching_rule(rules))
    max_error = tolerance * min_distrust if min_distrust > 0 else tolerance
    host_scores_df = compute_trust_scores(
        links, _build_seed_scores(with_rule_df), damping=damping, tolerance=max_error
    )
    scored_df = lookup_join(with_rule_df, materialize(host_scores_df), ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > distrust_ratio * F.col("trust")
    )
    verdict = F.coalesce("fit.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    classified_df = scored_df.withColumns(
        {"rule": F.concat("fit.host", "fit.path"), "verdict": verdict}
    )
    return unnest_columns(
        classified_df, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def build_host_graph(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the distinct edges from each ``host`` to every other ``target`` host that its pages link to.

    A page with null HTML or no host produces no edges. HTML is never truncated.
    """
    targets = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINK_HOST_PATTERN), 1))
    links_df = pages.select(
        extract_host(url).alias("host"), F.explode(targets).alias("target")
    )
    links_df = links_df.withColumn("target", ascii_lower(F.col("target"))).distinct()
    return links_df.filter((F.col("host") != "") & (F.col("host") != F.col("target")))


def compute_trust_scores(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds``, which has the same columns.

    In each iteration a host retains ``1 - damping`` of its incoming mass and splits the rest evenly among its
    neighbours. Both walks run in the same iterations, until each has a residual mass of at most ``tolerance``. That
    bounds the total error of its scores, regardless of the number of seeds. Mass that a dangling node cannot propagate
    is dropped, so the scores equal personalised PageRank up to a constant factor per walk.
    """
    require(
        0 <= damping < 1 and tolerance > 0,
        "damping must be in [0, 1) and tolerance above 0",
    )
    forward_df = links.select(F.lit("trust").alias("walk"), "host", "target")
    backward_df = links.select(F.lit("distrust"), "target", "host").toDF(
        *forward_df.columns
    )
    edges_df = checkpoint(forward_df.unionByName(backward_df))
    degrees_df = checkpoint(
        edges_df.groupBy("walk", "host").agg(F.count("*").alias("degree"))
    )

    residual_df = checkpoint(
        seeds.unpivot("host", ["trust", "distrust"], "walk", "mass").filter(
            F.col("mass") > 0
        )
    )
    accumulated_df = residual_df
    residual_by_walk = _sum_mass_by_walk(residual_df)
    while any(mass > tolerance for mass in residual_by_walk.values()):
        contribution = (damping * F.col("mass") / F.col("degree")).alias("mass")
        contributions = materialize(
            residual_df.join(degrees_df, ["walk", "host"]).select(
                "walk", "host", contribution
            )
        )
        messages_df = lookup_join(edges_df, contributions, ["walk", "host"]).filter(
            F.col("mass").isNotNull()
        )
        residual_df = checkpoint(
            messages_df.groupBy("walk", F.col("target").alias("host")).agg(
                F.sum("mass").alias("mass")
            )
        )
        accumulated_df, residual_by_walk = accumulated_df.unionByName(
            residual_df
        ), _sum_mass_by_walk(residual_df)

    def aggregate_score(walk: str) -> Column:
        return (
            (1 - damping)
            * F.sum(F.when(F.col("walk") == walk, F.col("mass")).otherwise(0.0))
        ).alias(walk)

    return accumulated_df.groupBy("host").agg(
        aggregate_score("trust"), aggregate_score("distrust")
    )


def _sum_mass_by_walk(residuals: DataFrame) -> dict[str, float]:
    return dict(residuals.groupBy("walk").agg(F.sum("mass")).collect())


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rules_array = nested_literal(
        [
            {
                "verdict": rule.verdict,
                "host": rule.host.encode().lower().decode(),
                "path": rule.path,
            }
            for rule in sorted_rules
        ],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.endswith(
            "host", F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith("path", rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def _build_seed_scores(pages_with_rule: DataFrame) -> DataFrame:
    def verdict_fraction(verdict: str) -> Column:
        return F.avg(F.col("fit.verdict").eqNullSafe(verdict).cast("double"))

    by_host = pages_with_rule.filter(F.col("host") != "").groupBy("host")
    return by_host.agg(
        verdict_fraction(ALLOW).alias("trust"),
        verdict_fraction(BLOCK).alias("distrust"),
    )
