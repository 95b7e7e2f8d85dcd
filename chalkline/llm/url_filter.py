"""URL filtering with a tree of path templates per host. Explicit rules take precedence over the tree.

The tree is built one path level at a time. Variable segments become wildcards, sibling branches with
statistically similar labels are merged, and every template gets a purity: its fraction of unwanted pages,
smoothed towards its parent's. Each level is a few aggregations and joins that adaptive query execution can
split, so no single task has to hold a whole host.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    when,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.frames import sanitize_text
from chalkline.operators.frames import join_skew_safe, sum_columns

# Keywords that indicate gambling, pill, adult and link-farm pages.
UNWANTED_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Matches long hexadecimal ids (including UUIDs) and numbers.
_VARIABLE_TEXT_PATTERN = r"(?i)(?<![0-9a-z])[0-9a-f][0-9a-f-]{15,}+(?![0-9a-z])|[0-9]+"
_PURITY_BANDS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """The fitted tree, stored as DataFrames of nodes and edges per level.

    ``templates[n]`` has the ``host``, ``template``, ``labelled``, ``unwanted`` and ``purity`` of the nodes at
    depth n. ``branches[n]`` maps a ``parent`` at that depth and a ``segment`` to a child ``template``;
    unlisted segments map to the wildcard.
    """

    templates: Sequence[DataFrame]
    branches: Sequence[DataFrame]


def mentions_terms(text_column: str, terms: Sequence[str] = UNWANTED_TERMS) -> Column:
    """Return a weak label: whether the page text contains any term as a whole word. Null text yields null."""
    alternation = "|".join(rf"\Q{term}\E" for term in terms)
    return col(text_column).rlike(
        rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def fit_templates(
    urls: DataFrame,
    is_unwanted: Column,
    *,
    max_depth: int = 6,
    min_support: int = 5,
    min_z: float = 3.0,
    smoothing: float = 2.0,
    url_column: str = "url",
) -> TemplateTree:
    """Fit the tree on all rows where ``is_unwanted`` is not null. Rows are not deduplicated.

    A segment gets its own branch if it has at least ``min_support`` labelled pages and its unwanted rate is at
    least ``min_z`` standard errors from its siblings'; such branches are merged if their rates are similar. All
    other segments merge into the wildcard. ``smoothing`` is the weight of the parent's purity, in pages. Paths
    are truncated to ``max_depth`` segments.
    """
    host, path = _parse_host_and_path(url_column)
    paths = checkpoint_df(
        urls.select(
            host.alias("host"),
            _split_path_segments(path, max_depth).alias("segments"),
            is_unwanted.alias("label"),
        )
        .groupBy("host", "segments")
        .agg(count("label").alias("labelled"), count_if("label").alias("unwanted"))
        .filter("labelled > 0")
        .withColumn("template", lit("/"))
    )
    num_labelled, num_unwanted, depth = paths.agg(
        *sum_columns("labelled", "unwanted"), F.max(size("segments"))
    ).first()

    def with_purity(counts: DataFrame, prior: Column) -> DataFrame:
        purity = (col("unwanted") + smoothing * prior) / (col("labelled") + smoothing)
        rate_columns = purity.alias("purity"), prior.alias("prior")
        return checkpoint_df(
            counts.select("host", "template", "labelled", "unwanted", *rate_columns)
        )

    # Exclude a node's own pages from the parent's counts, so that they are not counted again at every level.
    other_unwanted, other_labelled = (
        col(f"above.{name}") - col(name) for name in ("unwanted", "labelled")
    )
    parent_prior = (other_unwanted + smoothing * col("above.prior")) / (
        other_labelled + smoothing
    )

    hosts = paths.groupBy("host", "template").agg(*sum_columns("labelled", "unwanted"))
    templates = [with_purity(hosts, lit(num_unwanted / max(num_labelled, 1)))]
    branches = []
    for level in range(depth or 0):
        paths = _advance_path_level(paths, level).filter("segment IS NOT NULL")
        branches.append(
            checkpoint_df(_find_significant_branches(paths, min_support, min_z))
        )
        paths = checkpoint_df(_assign_templates(paths, branches[-1]))
        nodes = paths.groupBy("host", "parent", "template").agg(
            *sum_columns("labelled", "unwanted")
        )
        parents = templates[-1].selectExpr(
            "host", "template AS parent", "struct(labelled, unwanted, prior) AS above"
        )
        templates.append(
            with_purity(join_skew_safe(nodes, parents, "host", "parent"), parent_prior)
        )
    return TemplateTree(templates, branches)


def filter_urls(
    urls: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    max_purity: float = 0.6,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is blocked when
    its deepest matching template has a purity above ``max_purity``. A host without labels has no template
    and is allowed. A null URL, or one without ``://``, has an empty host and path. Duplicate rows are kept
    and classified.
    """
    host, path = _parse_host_and_path(url_column)
    parsed = urls.select(
        struct("*").alias("input"),
        host.alias("host"),
        path.alias("path"),
        _split_path_segments(path, len(tree.branches)).alias("segments"),
    )
    paths = (
        parsed.select("host", "segments").distinct().withColumn("template", lit("/"))
    )
    paths = paths.withColumn(
        "deepest", lit(None).cast("struct<template: string, purity: double>")
    )
    for level, templates in enumerate(tree.templates):
        if level:
            paths = _assign_templates(
                _advance_path_level(paths, level - 1), tree.branches[level - 1]
            )
        nodes = templates.select(
            "host", "template", struct("template", "purity").alias("here")
        )
        paths = join_skew_safe(paths, nodes, "host", "template").withColumn(
            "deepest", coalesce("here", "deepest")
        )
        paths = paths.drop("here")
    rule = _longest_matching_rule(rules)
    tree_verdict = when(col("deepest.purity") > max_purity, "block").otherwise("allow")
    added_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], tree_verdict),
        "template": col("deepest.template"),
        "purity": col("deepest.purity"),
    }
    input_columns = [
        col("input")[name].alias(name)
        for name in urls.columns
        if name.lower() not in added_columns
    ]
    joined = join_skew_safe(
        parsed, paths.select("host", "segments", "deepest"), "host", "segments"
    )
    return joined.select(
        *input_columns, *(column.alias(name) for name, column in added_columns.items())
    )


def _parse_host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text(url_column), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _split_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path after each slash, replacing ids and numbers with ``#``, which cannot occur in a path."""
    return F.slice(
        regexp_extract_all(
            regexp_replace(path, _VARIABLE_TEXT_PATTERN, "#"), lit("[^/]+/?"), 0
        ),
        1,
        max_depth,
    )


def _advance_path_level(paths: DataFrame, level: int) -> DataFrame:
    """Make each path's template the ``parent`` of its next ``segment``, which is null at the path's end."""
    next_level = paths.withColumns(
        {"parent": col("template"), "segment": get("segments", level)}
    )
    return next_level.drop("template")


def _assign_templates(paths: DataFrame, branches: DataFrame) -> DataFrame:
    """Look up the ``template`` for each path's segment, falling back to the wildcard."""
    wildcard = concat("parent", regexp_replace("segment", "[^/]+", "*"))
    return join_skew_safe(paths, branches, "host", "parent", "segment").withColumn(
        "template", coalesce("template", wildcard)
    )


def _find_significant_branches(
    paths: DataFrame, min_support: int, min_z: float
) -> DataFrame:
    """Find segments that differ significantly from their siblings, and merge those in the same purity band."""
    children = paths.groupBy("host", "parent", "segment").agg(
        *sum_columns("labelled", "unwanted")
    )
    parent_stats = children.groupBy("host", "parent").agg(
        F.sum("labelled").alias("family"), expr("sum(unwanted) / sum(labelled) AS rate")
    )
    # Two-proportion z-test of each child against its siblings.
    z_score = expr(
        "try_divide(unwanted - labelled * rate, sqrt(rate * (1 - rate) * labelled * (1 - labelled / family)))"
    )
    significant = (
        join_skew_safe(children, parent_stats, "host", "parent")
        .filter((col("labelled") >= min_support) & (F.abs(z_score) >= min_z))
        .withColumn("band", F.round(_PURITY_BANDS * col("unwanted") / col("labelled")))
    )
    band_names = significant.groupBy("host", "parent", "band").agg(
        when(
            count("*") > 1,
            format_string("{%s and %d alike}", F.min("segment"), count("*") - 1),
        )
        .otherwise(F.min("segment"))
        .alias("name")
    )
    branches = join_skew_safe(significant, band_names, "host", "parent", "band")
    return branches.select(
        "host", "parent", "segment", concat("parent", "name").alias("template")
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        candidates.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )
