"""URL filtering with static rules and path templates learned from labelled pages.

Each host's paths form a tree of segments. Numbers and identifiers are replaced with wildcards first. Then, level by
level, segments with few pages and branches whose bad-page rate does not differ significantly from their siblings' are
collapsed into ``*``, merging their subtrees. A template is rejected if its smoothed bad-page rate is high.

Every step is an aggregation or an equi-join of counts, so no task holds a host's full tree in memory.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.llm.corpus import materialize
from foldwright.plans.hot_keys import summarize_for_join

_COUNTS = ("pages", "labelled", "bad")
_BRANCH_KEYS = ["host", "template", "segment"]
# Matches a UUID or a hexadecimal string too long to be a word.
_IDENTIFIER = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _segments(max_depth: int) -> Column:
    """Split the path into segments, masking numbers and ids. Segments beyond ``max_depth`` collapse into ``{rest}``."""
    normalized_path = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    parts = F.array_remove(F.split(normalized_path, "/"), "")
    return F.when(
        F.size(parts) > max_depth,
        F.array_append(F.slice(parts, 1, max_depth), "{rest}"),
    ).otherwise(parts)


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return summarize_for_join(
        df, keys, *(F.sum(name).alias(prefix + name) for name in _COUNTS)
    )


def _find_significant_branches(
    paths: DataFrame, level: int, min_pages: int, z_score: float
) -> DataFrame:
    """Return the frequent ``(host, template, segment)`` branches at ``level`` that differ from their siblings.

    Bad-page rates are compared with a two-proportion z-test. Branches are also kept if the test is undefined.
    """
    branches = _sum_counts(
        paths.withColumn("segment", F.get("segments", level)).filter(
            "segment IS NOT NULL"
        ),
        *_BRANCH_KEYS,
    )
    parents = _sum_counts(branches, "host", "template", prefix="all_")
    rate_diff = F.expr(
        "try_divide(bad, labelled) - try_divide(all_bad - bad, all_labelled - labelled)"
    )
    pooled = F.try_divide("all_bad", "all_labelled")
    variance = (
        pooled
        * (1 - pooled)
        * F.expr("try_divide(1, labelled) + try_divide(1, all_labelled - labelled)")
    )
    is_similar = F.coalesce(
        rate_diff * rate_diff <= z_score**2 * variance, F.lit(False)
    )
    significant = (
        branches.filter(F.col("pages") >= min_pages)
        .join(parents, ["host", "template"])
        .filter(~is_similar)
    )
    return materialize(
        significant.select(*_BRANCH_KEYS, F.lit(True).alias("own")), "url-branches"
    )


def _descend(
    paths: DataFrame, level: int, significant_branches: DataFrame
) -> DataFrame:
    """Append the segment at ``level`` to each ``template`` if its branch is significant, or ``*`` otherwise."""
    joined = paths.withColumn("segment", F.get("segments", level)).join(
        significant_branches, _BRANCH_KEYS, "left"
    )
    template = F.expr(
        "CASE WHEN segment IS NULL THEN template ELSE template || '/' || if(own, segment, '*') END"
    )
    return joined.withColumn("template", template).drop("segment", "own")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    path = F.col("path")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith("." + rule.host)
        ) & path.startswith(rule.path)
        match_exprs.append(
            F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))
        )
    return F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))


@dataclass(frozen=True)
class PathTemplates:
    """Learned URL path templates.

    ``levels`` holds the unmerged branches at each depth. ``templates`` has the columns
    ``(host, template, pages, labelled, bad, purity, rejected)``.
    """

    levels: tuple[DataFrame, ...]
    templates: DataFrame
    max_depth: int

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        min_pages: int = 5,
        z_score: float = 2.58,
        smoothing: float = 2.0,
        min_purity: float = 0.6,
        max_depth: int = 6,
    ) -> PathTemplates:
        """Fit templates on all ``(url, bad)`` rows. Rows with a null ``bad`` count as unlabelled pages in the tree.

        ``purity`` is the bad-page rate, smoothed towards the global rate with a pseudocount of ``smoothing``. A
        template is rejected if its purity is at least ``min_purity`` and it has at least one bad page. Rows are not
        deduplicated. URLs that are null or lack ``://`` are grouped under an empty host and path.
        """
        urls = pages.select(
            *_host_and_path(), F.col("bad").cast("boolean").alias("label")
        )
        paths = urls.groupBy("host", _segments(max_depth).alias("segments")).agg(
            F.count("*").alias("pages"),
            F.count("label").alias("labelled"),
            F.count_if("label").alias("bad"),
        )
        paths = materialize(paths, "url-paths").withColumn("template", F.lit(""))
        depth, global_bad_rate = paths.selectExpr(
            "max(size(segments))", "try_divide(sum(bad), sum(labelled))"
        ).first()
        levels = []
        for level in range(depth or 0):
            levels.append(_find_significant_branches(paths, level, min_pages, z_score))
            paths = _descend(paths, level, levels[-1])
        purity = F.try_divide(
            F.col("bad") + smoothing * (global_bad_rate or 0.0),
            F.col("labelled") + smoothing,
        )
        is_rejected = (F.col("bad") > 0) & (purity >= min_purity)
        templates = _sum_counts(paths, "host", "template").withColumns(
            {"purity": purity, "rejected": is_rejected}
        )
        return cls(tuple(levels), materialize(templates, "url-templates"), max_depth)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the templates to a new directory, so that future URLs can be classified before they are fetched."""
        for level, significant_branches in enumerate(self.levels):
            significant_branches.write.parquet(storage.join(path, f"level_{level}"))
        self.templates.write.parquet(storage.join(path, "templates"))
        metadata = {"levels": len(self.levels), "max_depth": self.max_depth}
        storage.write_json(spark, storage.join(path, "tree.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PathTemplates:
        """Load saved templates."""
        metadata = storage.read_json(spark, storage.join(path, "tree.json"))
        levels = tuple(
            spark.read.parquet(storage.join(path, f"level_{level}"))
            for level in range(metadata["levels"])
        )
        return cls(
            levels,
            spark.read.parquet(storage.join(path, "templates")),
            metadata["max_depth"],
        )

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return ``(page_id, host, path, rule, verdict, template, purity)`` for each ``(page_id, url)`` row.

        The longest matching rule takes precedence, with ties resolved to ``block``. If no rule matches, the verdict is
        ``block`` for rejected templates and ``allow`` for all others, including unseen ones. The host follows the first
        ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or lacks ``://``. Ids are passed
        through unchanged.
        """
        urls = pages.select("page_id", *_host_and_path())
        urls = urls.withColumns(
            {"segments": _segments(self.max_depth), "template": F.lit("")}
        )
        for level, significant_branches in enumerate(self.levels):
            urls = _descend(urls, level, significant_branches)
        wildcard_suffix = F.repeat(F.lit("/*"), F.size("segments") - len(self.levels))
        urls = urls.withColumn("template", F.concat("template", wildcard_suffix))
        joined = urls.join(self.templates, ["host", "template"], "left").withColumn(
            "fit", _match_longest_rule(rules)
        )
        verdict = "coalesce(fit[1], if(rejected, 'block', 'allow')) AS verdict"
        return joined.selectExpr(
            "page_id", "host", "path", "fit[0] AS rule", verdict, "template", "purity"
        )
