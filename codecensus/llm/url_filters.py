"""Allowing and blocking URLs by rules and by learned path templates, with built-in functions only.

Junk tends to live in certain sections of a site. The labelled paths of each host are therefore
grown into a tree, level by level. Numbers, ids and rare segments become wildcards. A branch whose
labels look like those of its siblings joins the wildcard too, and branches that stand out are
merged with those that stand out alike. A path through the tree is a template, and a template is
blocked when its smoothed share of bad pages is high.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from codecensus.llm.rows import ascii_lower, pack_rows, unpack_rows
from codecensus.scaling.joins import lookup_join, salted_join
from codecensus.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_VARIABLE_PART = "[0-9a-fA-F-]{16,}|[0-9]+"
_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """Fits the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    levels: int = 6  # the last level takes the whole rest of a path as its segment
    min_branch_pages: int = 5  # a segment with fewer labelled pages is a variable
    min_z_score: float = 2.58  # how far a branch must be from its siblings to stand out
    rate_bands: int = (
        5  # siblings that stand out merge if their bad shares are in one band
    )
    smoothing: float = 4.0  # the weight of the prior, in pages


class TemplateTree(NamedTuple):
    settings: TreeSettings
    branches: dict[int, DataFrame]  # by level: (host, template, segment, branch)
    templates: DataFrame  # (host, template, n_pages, n_bad, purity)
    hosts: DataFrame  # (host, host_purity)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def fit_templates(
    labelled: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Grow the trees of all hosts from rows of ``url`` and ``is_bad``.

    Rows without a host or a label are ignored, and each repeat counts. A template's ``purity`` is
    its share of bad pages, smoothed towards its host's, which is smoothed towards that of all.
    """
    paths = materialize(
        labelled.select(*_host_and_path_columns(), "is_bad")
        .filter((col("host") != "") & col("is_bad").isNotNull())
        .groupBy("host", _path_segments(settings).alias("segments"))
        .agg(count("*").alias("n_pages"), count_if("is_bad").alias("n_bad"))
        .withColumn("template", lit(""))
    )
    depth, pages, bad = paths.agg(F.max(size("segments")), *_totals()).first()
    branches = {}
    for level in range(depth or 0):
        distinct = materialize(_find_distinct_branches(paths, level, settings))
        if distinct.isEmpty():
            paths = _extend_templates(paths, level, None, ["segments"])
        else:
            branches[level] = distinct
            paths = materialize(_extend_templates(paths, level, distinct, ["segments"]))

    def smoothed(prior: Column | float) -> Column:
        weight = settings.smoothing
        return (col("n_bad") + weight * prior) / (col("n_pages") + weight)

    host_purity = smoothed(bad / pages if pages else 0.0).alias("host_purity")
    hosts = materialize(
        paths.groupBy("host").agg(*_totals()).select("host", host_purity)
    )
    templates = (
        lookup_join(
            paths.groupBy(*_NODE_KEY).agg(*_totals()), hosts, ["host"], ["template"]
        )
        .withColumn("purity", smoothed(col("host_purity")))
        .drop("host_purity")
    )
    return TemplateTree(settings, branches, materialize(templates), hosts)


def with_url_verdicts(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    max_purity: float = 0.6,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The longest fitting rule decides, and of equally long ones the first. Without one the page is
    blocked if its ``purity`` is above ``max_purity``. A template without labels has the purity of
    its host, and a host without labels has none and is allowed. A URL that is null or lacks
    ``://`` has an empty host and path. Every row is judged, repeats too.
    """
    placed = (
        pack_rows(pages, url=col("url"))
        .select("row", "url", *_host_and_path_columns())
        .withColumns({"segments": _path_segments(tree.settings), "template": lit("")})
    )
    for level in range(tree.settings.levels):
        placed = _extend_templates(placed, level, tree.branches.get(level), ["url"])
    rated = lookup_join(
        placed, tree.templates.select(*_NODE_KEY, "purity"), _NODE_KEY, ["url"], "left"
    )
    rated = lookup_join(rated, tree.hosts, ["host"], ["url"], "left")

    rule = _match_longest_rule(rules)
    purity = coalesce("purity", "host_purity")
    learned = when(purity > max_purity, BLOCK).otherwise(ALLOW)
    judged = rated.withColumns(
        {
            "rule": rule["rule"],
            "verdict": coalesce(rule["verdict"], learned),
            "purity": purity,
        }
    )
    return unpack_rows(judged, "host", "path", "rule", "verdict", "template", "purity")


def _host_and_path_columns() -> list[Column]:
    return [url_host(col("url")).alias("host"), url_path(col("url")).alias("path")]


def _path_segments(settings: TreeSettings) -> Column:
    general = regexp_replace(btrim("path", lit("/")), _VARIABLE_PART, WILDCARD)
    return array_remove(split(general, "/+", settings.levels), "")


def _totals(prefix: str = "n") -> list[Column]:
    return [
        F.sum("n_pages").alias(f"{prefix}_pages"),
        F.sum("n_bad").alias(f"{prefix}_bad"),
    ]


def _find_distinct_branches(
    paths: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """The segments of a level that stay out of the wildcard, each with its merged ``branch``."""
    children = (
        paths.filter(size("segments") > level)
        .groupBy(*_NODE_KEY, get("segments", level).alias("segment"))
        .agg(*_totals())
    )
    parents = children.groupBy(*_NODE_KEY).agg(*_totals("all"))
    is_fixed = (col("n_pages") >= settings.min_branch_pages) & (
        col("segment") != WILDCARD
    )

    # The two-proportion z-test of a child against the rest of its parent.
    pages = col("n_pages")
    rate = col("all_bad") / col("all_pages")
    deviation = sqrt(pages * rate * (1 - rate) * (1 - pages / col("all_pages")))
    z_score = try_divide(F.abs(col("n_bad") - pages * rate), deviation)
    band = greatest(ceil(settings.rate_bands * col("n_bad") / pages), lit(1))
    outstanding = materialize(
        salted_join(children.filter(is_fixed), parents, _NODE_KEY, ["segment"])
        .filter(z_score >= settings.min_z_score)
        .select(*_NODE_KEY, "segment", band.alias("band"))
    )
    name = concat(F.min("segment"), when(count("*") > 1, "|...").otherwise(""))
    merged = outstanding.groupBy(*_NODE_KEY, "band").agg(name.alias("branch"))
    return salted_join(outstanding, merged, [*_NODE_KEY, "band"], ["segment"]).drop(
        "band"
    )


def _extend_templates(
    paths: DataFrame, level: int, branches: DataFrame | None, spread_by: Sequence[str]
) -> DataFrame:
    """Extend each ``template`` by the branch that its segment of this level belongs to."""
    stepped = paths.withColumn("segment", get("segments", level))
    branch = lit(WILDCARD)
    if branches is not None:
        stepped = lookup_join(
            stepped, branches, [*_NODE_KEY, "segment"], spread_by, "left"
        )
        branch = coalesce("branch", branch)
    extended = concat_ws("/", "template", when(col("segment").isNotNull(), branch))
    return stepped.withColumn("template", extended).select(*paths.columns)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def outcome(rule: Rule) -> Column:
        on_host = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(on_host & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_rule = lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    return coalesce(*map(outcome, longest_first), no_rule)
