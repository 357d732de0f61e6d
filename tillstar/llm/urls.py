"""URL filtering using explicit rules and a path template tree learned per host.

Low-quality pages tend to cluster under a few path patterns, such as tag lists, search results and calendars. The tree
learns these patterns from labelled pages and then classifies every matching page, labelled or not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import columns
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Path tokens that are always treated as variables: hashes, UUIDs and any other numbers.
_IDENTIFIER = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{8,}+(?![A-Za-z])|[0-9]+"
)
_BOILERPLATE = (
    r"(?is)<(script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # A segment with fewer pages than this under its parent becomes a wildcard.
    min_pages: int = 5
    # A branch is significant if its bad-page rate is more than this many standard errors from its siblings' rate.
    z_score: float = 3.0
    # Number of bands that bad-page rates are bucketed into. Significant branches in the same band are merged.
    bands: int = 5
    # Path segments beyond this depth are treated as a single final segment.
    depth: int = 6
    # Prior weight, in labels, for smoothing a template's rate towards its host's and a host's towards the global rate.
    smoothing: float = 5.0
    # A template is blocked if its smoothed bad-page rate is at or above this threshold.
    min_purity: float = 0.7


def is_thin_content(html: Column | str, min_words: int = 50) -> Column:
    """Flag pages with little text outside markup and navigation, to label unlabelled crawls. Null for null input."""
    return (
        F.regexp_count(
            F.regexp_replace(html, _BOILERPLATE, " "), F.lit(columns.WORD_PATTERN)
        )
        < min_words
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page as allowed or blocked, given `page_id`, `url` and a nullable `is_bad` label.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, and the page's `template` with its
    `purity`. Rules override the tree; ties between equally long rules go to the first one listed.

    A URL that is null or lacks '://' has an empty host and path, and all such pages share one template. Without labels
    the tree blocks nothing. Every input row is counted and produces one output row, including duplicates and null ids.
    Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(columns.null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", columns.ascii_lower(host).alias("host"), path.alias("path"), "is_bad"
    )
    parsed = materialize(
        parsed.withColumn("shape", F.regexp_replace("path", _IDENTIFIER, "{n}")), "urls"
    )
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    templates = _with_purity(
        _with_templates(materialize(shapes, "url_shapes"), settings), settings.smoothing
    )

    rule_match = _longest_matching_rule(rules)
    tree_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce(rule_match.verdict, tree_verdict).alias("verdict")
    scored = lookup_join(parsed, templates, ["host", "shape"], unique_column="page_id")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule_match.rule.alias("rule"),
        verdict,
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add `template` by building every host's tree one level at a time. Merged branches share their subtrees."""
    segments = F.split("shape", "/", settings.depth + 2)
    num_levels = shapes.agg(F.max(F.size(segments))).first()[0] or 0
    shapes = shapes.withColumn("template", F.col("host"))
    for level in range(1, num_levels):
        shapes = shapes.withColumn("segment", F.get(segments, level))
        branches = _branches(shapes.filter(F.col("segment").isNotNull()), settings)
        next_segment = F.when(
            F.col("segment").isNotNull(), F.coalesce("branch", F.lit(WILDCARD))
        )
        joined = lookup_join(shapes, branches, ["template", "segment"], "left")
        joined = joined.withColumn(
            "template", F.concat_ws("/", "template", next_segment)
        ).drop("segment", "branch")
        shapes = materialize(joined, "url_level")
    return shapes


def _branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign a `branch` to each frequent segment under each template. 'de|+2' means 'de' and two similar siblings."""
    parent_counts = _sum_counts(shapes, "template", prefix="all_")
    frequent_segments = _sum_counts(shapes, "template", "segment").filter(
        F.col("pages") >= settings.min_pages
    )

    # Two-proportion z-test of a branch against all its siblings.
    labelled = F.col("labelled")
    parent_rate = F.try_divide("all_bad", "all_labelled")
    variance = (
        labelled
        * parent_rate
        * (1 - parent_rate)
        * (1 - F.try_divide(labelled, "all_labelled"))
    )
    is_significant = (variance > 0) & (
        F.abs(F.col("bad") - labelled * parent_rate)
        > settings.z_score * F.sqrt(variance)
    )
    rate_band = F.least(
        F.floor(F.try_divide("bad", labelled) * settings.bands),
        F.lit(settings.bands - 1),
    )
    band = F.when(is_significant, rate_band).otherwise(-1)
    banded = frequent_segments.join(parent_counts, "template").select(
        "template", "segment", band.alias("band")
    )

    suffix = F.when(F.count("*") > 1, F.format_string("+%d", F.count("*") - 1))
    branch_names = banded.groupBy("template", "band").agg(
        F.concat_ws("|", F.min("segment"), suffix).alias("branch")
    )
    return materialize(
        banded.join(branch_names, ["template", "band"]).drop("band"), "url_branches"
    )


def _with_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Add `purity`: each template's bad-page rate smoothed towards its host's, itself smoothed towards the global rate.

    The global rate weights all hosts equally, so one large spam site does not bias the prior for the others.
    """

    def smooth_rate(prefix: str, prior: Column) -> Column:
        return F.try_divide(
            F.col(f"{prefix}bad") + smoothing * prior,
            F.col(f"{prefix}labelled") + smoothing,
        )

    host_counts = _sum_counts(shapes, "host", prefix="host_")
    host_rate = F.try_divide("host_bad", "host_labelled")
    global_rate = (
        host_counts.agg(
            F.try_divide(F.sum(host_rate), F.count(host_rate) + smoothing)
        ).first()[0]
        or 0.0
    )
    purities = (
        _sum_counts(shapes, "host", "template")
        .join(host_counts, "host")
        .select(
            "template",
            smooth_rate("", smooth_rate("host_", F.lit(global_rate))).alias("purity"),
        )
    )
    scored = lookup_join(
        shapes.drop(*_COUNT_COLUMNS),
        materialize(purities, "url_purities"),
        ["template"],
    )
    return materialize(scored, "url_templates")
