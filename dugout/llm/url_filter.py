"""Classify URLs with explicit rules and a learned path template tree, using DataFrame functions.

Each host has a tree with one level per path segment. Numbers and ids are first normalized to
placeholders. Branches whose labels do not differ significantly from their siblings' are merged,
along with their subtrees, into one ``*`` branch. A template is blocked if its purity, the fraction
of bad pages smoothed towards its parent's, is high.

Levels where all siblings merge are skipped: ``fork`` records the depth of a node's next split.
Paths of any depth are therefore evaluated in full, with one iteration per level of nested forks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.columns import lower_ascii, null_to_empty
from dugout.operators.skew import GroupSizes
from dugout.sizes import get_row_bound_or_count
from dugout.storage import materialize, measure

ALLOW, BLOCK = "allow", "block"
REJECT_PURITY = 0.8

_URL = r"://([^/?#]*)([^?#]*)"
_ID = r"(?i)(?<![0-9a-z])(?=[0-9a-f-]{0,36}[0-9])[0-9a-f][0-9a-f-]{14,}+(?![0-9a-z])"
_WILDCARD = "*"
_SHAPE_COLUMNS = ["host", "segments"]

# Sentinel that cannot occur in a path. Appended so that the end of a path forms its own branch.
_END_MARKER = "?"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTree:
    """A path template tree, where ``generations[i]`` holds the nodes with ``i`` forks above them.

    Node columns are host, parent, segment, template, depth, fork, pages, bad and purity.
    """

    generations: Sequence[DataFrame]

    @property
    def nodes(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.generations)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL, 2)


def learn_templates(
    labelled: DataFrame, min_pages: int = 5, min_z: float = 3.0, smoothing: float = 2.0
) -> TemplateTree:
    """Learn a template tree per host from ``url`` and the boolean ``bad``, ignoring null labels.

    A branch is split from its siblings if it has at least ``min_pages`` pages and its bad-page
    rate differs from theirs by at least ``min_z`` standard errors. The tree grows until no branch
    qualifies. ``smoothing`` is the weight, in pages, of the parent's purity; root nodes use the
    whole corpus as their prior. Duplicate rows are all counted. Empty input yields an empty tree.
    """
    segments = _normalize_path_segments(url_path("url")).alias("segments")
    urls = labelled.select(url_host("url").alias("host"), segments, "bad")
    counts = F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    shapes, (pages, bad) = measure(
        urls.groupBy(_SHAPE_COLUMNS).agg(*counts).filter("pages > 0"),
        *_page_count_aggregates(),
    )
    sizes = GroupSizes(shapes, ["host"])
    null_str = F.lit(None).cast("string")
    root_cols = {
        "parent": null_str,
        "segment": null_str,
        "template": F.lit(""),
        "depth": F.lit(0),
    }
    shapes = shapes.withColumns(
        root_cols | {"prior": F.lit(((bad or 0) + 1) / ((pages or 0) + 2))}
    )
    purity = (F.col("bad") + F.col("prior") * smoothing) / (F.col("pages") + smoothing)

    generations = []
    while True:
        branches = materialize(
            _find_first_significant_branches(shapes, sizes, min_pages, min_z)
        )
        forks = branches.select("host", "template", "fork").distinct()
        nodes = (
            shapes.groupBy("host", *root_cols, "prior")
            .agg(*_page_count_aggregates())
            .withColumn("purity", purity)
        )
        nodes = materialize(
            sizes.join(nodes.drop("prior"), forks, "left", also_on=["template"])
        )
        generations.append(nodes)
        if not get_row_bound_or_count(branches):
            return TemplateTree(generations)
        shapes = materialize(_advance_past_forks(shapes, nodes, branches, sizes))


def judge_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    reject_purity: float = REJECT_PURITY,
) -> DataFrame:
    """Classify each ``url``, returning page_id, host, path, rule, verdict, template and purity.

    The longest matching rule applies, with block rules winning ties. If none matches, the URL is
    mapped to the deepest matching template in its host's tree and blocked if the purity is at
    least ``reject_purity``. Hosts without labelled pages have no template and are allowed. URLs
    that are null or lack ``://`` get an empty host and path. Duplicates are kept, extra columns
    are ignored, and empty input yields no rows.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.withColumn("segments", _normalize_path_segments(F.col("path")))
    shapes = materialize(urls.groupBy(_SHAPE_COLUMNS).count())
    matched = GroupSizes(shapes, _SHAPE_COLUMNS, "count").join(
        urls, _walk(shapes, tree), "left"
    )

    null_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked
    ]
    tree_verdict = F.when(F.col("place.purity") >= reject_purity, BLOCK).otherwise(
        ALLOW
    )
    suffix = F.repeat(
        F.lit(f"/{_WILDCARD}"), F.size("segments") - 1 - F.col("place.depth")
    )
    return matched.withColumn("winner", F.coalesce(*rule_matches, null_rule)).select(
        "page_id",
        "host",
        "path",
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.verdict", tree_verdict).alias("verdict"),
        F.btrim(F.concat("place.template", suffix), F.lit(_END_MARKER)).alias(
            "template"
        ),
        "place.purity",
    )


def _normalize_path_segments(path: Column) -> Column:
    """Return path segments plus the end marker, with hex ids as ``{id}`` and numbers as ``{n}``."""
    normalized = F.regexp_replace(F.regexp_replace(path, _ID, "{id}"), "[0-9]+", "{n}")
    return F.array_append(F.split(F.btrim(normalized, F.lit("/")), "/+"), _END_MARKER)


def _page_count_aggregates() -> list[Column]:
    return [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]


def _find_first_significant_branches(
    shapes: DataFrame, sizes: GroupSizes, min_pages: int, min_z: float
) -> DataFrame:
    """Return each node's shallowest segments that differ from their siblings under a z-test."""
    tail = F.posexplode(F.slice("segments", F.col("depth") + 1, F.size("segments")))
    branches = materialize(
        shapes.select(
            "host", "template", "depth", "pages", "bad", tail.alias("step", "segment")
        )
        .groupBy("host", "template", F.expr("depth + step + 1 AS fork"), "segment")
        .agg(*_page_count_aggregates())
    )
    sibling_stats = branches.groupBy("host", "template", "fork").agg(
        F.sum("pages").alias("all_pages"),
        (F.sum("bad") / F.sum("pages")).alias("share"),
    )
    residual = F.expr("bad - pages * share")
    variance = F.expr("pages * share * (1 - share) * (1 - pages / all_pages)")
    differs = (
        (F.col("pages") >= min_pages)
        & (variance > 0)
        & (residual**2 >= min_z**2 * variance)
    )
    significant = sizes.join(
        branches, sibling_stats, also_on=["template", "fork"]
    ).filter(differs)
    significant = significant.select("host", "template", "fork", "segment")
    first_forks = significant.groupBy("host", "template").agg(
        F.min("fork").alias("fork")
    )
    return sizes.join(significant, first_forks, also_on=["template", "fork"])


def _advance_past_forks(
    shapes: DataFrame, nodes: DataFrame, branches: DataFrame, sizes: GroupSizes
) -> DataFrame:
    """Route shapes that reach their node's fork to the matching branch, or else the wildcard."""
    fork_nodes = nodes.filter("fork IS NOT NULL").select(
        "host", "template", "fork", "purity"
    )
    shapes = sizes.join(shapes, fork_nodes, also_on=["template"])
    shapes = shapes.withColumn("segment", F.expr("get(segments, fork - 1)"))
    shapes = shapes.filter("segment IS NOT NULL")
    exact = branches.selectExpr("host", "template", "segment", "segment AS own")
    segment = F.coalesce("own", F.lit(_WILDCARD))
    skipped = F.repeat(F.lit(f"/{_WILDCARD}"), F.expr("fork - depth - 1"))
    suffix = F.when(segment == _END_MARKER, segment).otherwise(
        F.concat(F.lit("/"), segment)
    )
    return sizes.join(shapes, exact, "left", also_on=["template", "segment"]).select(
        *_SHAPE_COLUMNS,
        "pages",
        "bad",
        F.col("template").alias("parent"),
        segment.alias("segment"),
        F.concat("template", skipped, suffix).alias("template"),
        F.col("fork").alias("depth"),
        F.col("purity").alias("prior"),
    )


def _with_node_struct(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.withColumn(name, F.struct("template", "depth", "fork", "purity"))


def _walk(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Find the deepest matching node (``place``) per path shape, avoiding per-URL joins."""
    sizes, (roots, *generations) = GroupSizes(shapes, ["host"]), tree.generations
    roots = _with_node_struct(roots, "place").select("host", "place")
    matched = materialize(sizes.join(shapes.select(_SHAPE_COLUMNS), roots, "left"))
    for nodes in generations:
        matched = materialize(_descend(matched, nodes, sizes))
    return matched


def _descend(matched: DataFrame, nodes: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Advance each shape's ``place`` to the exact-match child, or the wildcard child, if any."""
    segment = F.expr("get(segments, place.fork - 1)")
    parent = F.when(segment.isNotNull(), F.col("place.template"))
    df = matched.withColumns({"segment": segment, "parent": parent})
    exact = _with_node_struct(nodes, "own").select("host", "parent", "segment", "own")
    wildcard = _with_node_struct(nodes, "merged").filter(F.col("segment") == _WILDCARD)
    df = sizes.join(df, exact, "left", also_on=["parent", "segment"])
    df = sizes.join(
        df, wildcard.select("host", "parent", "merged"), "left", also_on=["parent"]
    )
    return df.withColumn("place", F.coalesce("own", "merged", "place")).select(
        matched.columns
    )
