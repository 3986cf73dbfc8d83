"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long text, so the search is asymmetric: each item is sketched by
its smallest shingle hashes, and each document probes the sketches with all of its hashes. Items are partitioned by
size in powers of two. Each partition's sketch length exceeds the number of missing shingles allowed for its largest
item, so there are no false negatives and short items keep short sketches. Candidates are verified against the actual
shingles.

Only DataFrame functions are used. Corpus shingles are shuffled only if they pass a fixed-size Bloom filter.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.llm.corpus import (
    broadcast_if_small,
    join_by_document,
    materialize,
    text_or_empty,
    texts,
)
from foldwright.plans.hot_keys import summarize_for_join

# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
FILTER_ROWS = 1 << 20
_EXTRA_SKETCH_HASHES = 2


def _tokenize() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}\p{M}]+"), "")


def _places() -> Column:
    return F.sequence(F.lit(0), F.size("words") - F.col("width"))


def _shingles() -> Column:
    return F.transform(
        _places(),
        lambda start: F.concat_ws(" ", F.slice("words", start + 1, F.col("width"))),
    )


def _shingle_hashes(df: DataFrame, max_width: int, *keep: str) -> DataFrame:
    """Return one ``hash`` row per shingle of ``width`` consecutive ``words``, without building shingle strings."""
    words = [
        F.when(F.col("width") > offset, F.get("words", F.col("place") + offset))
        for offset in range(max_width)
    ]
    return df.withColumn("place", F.explode(_places())).select(
        *keep, F.xxhash64(*words).alias("hash")
    )


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    tolerance = 1 - Fraction(threshold).limit_denominator(10_000)
    return F.floor(size.cast("long") * tolerance.numerator / tolerance.denominator)


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, min_item_words: int
) -> DataFrame:
    items = (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") >= min_item_words)
        .distinct()
    )
    items = items.withColumns(
        {
            "item": F.xxhash64("words"),
            "width": F.least(F.size("words"), F.lit(shingle_words)),
        }
    )
    items = items.withColumn("item_shingles", F.array_distinct(_shingles())).withColumn(
        "size", F.size("item_shingles")
    )
    return materialize(items, "benchmark-items")


def _build_sketches(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``(item, hash, needed)`` sketches; a document containing the item matches at least ``needed`` hashes."""
    hashes = _shingle_hashes(items, shingle_words, "item", "size").distinct()
    # Rank shingles shared by many items last, so a common prompt does not pair those items with every document.
    hashes = hashes.join(
        summarize_for_join(hashes, "hash", F.count("*").alias("sharers")), "hash"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("sharers", "hash"))
    partition_bound = F.pow(2, F.ceil(F.log2("size")))
    sketch_length = F.least(
        "size", _max_missing_shingles(partition_bound, threshold) + _EXTRA_SKETCH_HASHES
    )
    min_matches = sketch_length - _max_missing_shingles(F.col("size"), threshold)
    sketches = hashes.withColumn("rank", rank).filter(F.col("rank") <= sketch_length)
    return materialize(
        sketches.select("item", "hash", min_matches.alias("needed")),
        "benchmark-sketches",
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``(doc_id, variant, item)`` where the document matches at least ``needed`` of the item's sketch hashes."""
    block = F.pmod("hash", F.lit(FILTER_ROWS)).alias("row")
    mask = F.expr(
        "shiftleft(1L, int(shiftright(hash, 32) & 63)) | shiftleft(1L, int(shiftright(hash, 38) & 63))"
    )
    bloom = sketches.groupBy(block).agg(F.bit_or(mask).alias("bits"))

    tokens = docs.select("doc_id", "variant", _tokenize().alias("words")).withColumn(
        "width", F.explode(F.lit(widths))
    )
    probes = _shingle_hashes(
        tokens.filter(F.size("words") >= F.col("width")),
        max(widths),
        "doc_id",
        "variant",
    )
    probes = (
        probes.select("*", block)
        .join(F.broadcast(bloom), "row")
        .filter(F.col("bits").bitwiseAND(mask) == mask)
    )
    hits = probes.select("doc_id", "variant", "hash").distinct().join(sketches, "hash")
    hit_counts = hits.groupBy("doc_id", "variant", "item", "needed").count()
    return materialize(
        hit_counts.filter("count >= needed").select("doc_id", "variant", "item"),
        "benchmark-candidates",
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    min_item_words: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or min(shingle_words, min_item_words) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingles and items need at least one word"
        )
    items = _prepare_benchmark_items(benchmark, shingle_words, min_item_words)
    widths = sorted(items.agg(F.collect_set("width")).first()[0]) or [shingle_words]
    candidates = _find_candidates(
        texts(docs), _build_sketches(items, shingle_words, threshold), widths
    )

    candidate_docs = join_by_document(texts(docs), broadcast_if_small(candidates))
    pairs = candidate_docs.select(
        "doc_id", "variant", "item", _tokenize().alias("words")
    ).join(items.drop("words"), "item")
    shared = F.size(F.array_intersect(_shingles(), "item_shingles")).alias("shared")
    overlaps = materialize(
        pairs.select("doc_id", "variant", "item_id", shared, "size").distinct(),
        "benchmark-matches",
    )
    return overlaps.filter(
        F.col("size") - F.col("shared")
        <= _max_missing_shingles(F.col("size"), threshold)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shared, n_item_shingles, containment)`` for each benchmark item in a document.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's distinct shingles.
    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased sequences of letters and digits.
    An item shorter than one shingle must match in full. Items that are null or shorter than ``min_item_words`` are not
    evidence of contamination and never match, nor do documents without words. Duplicate rows in either table count
    once, and null IDs are reported like any other ID.
    """
    matches = _find_matches(docs, benchmark, threshold, shingle_words, min_item_words)
    count_exprs = "bigint(shared) AS n_shared", "bigint(size) AS n_item_shingles"
    return matches.selectExpr(
        "doc_id", "item_id", *count_exprs, "shared / size AS containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    matches = _find_matches(docs, benchmark, threshold, shingle_words, min_item_words)
    return join_by_document(
        docs, broadcast_if_small(matches.select("doc_id", "variant")), "anti"
    )
