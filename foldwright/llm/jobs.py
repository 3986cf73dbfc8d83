"""Jobs that run the text operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Training jobs hold out a fixed fraction of the ids for reproducible evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.jobs.tables import read_table
from foldwright.llm import quality
from foldwright.llm.decontamination import find_contamination
from foldwright.llm.exact_duplicates import find_exact_duplicates
from foldwright.llm.language_model import score_with_language_model
from foldwright.llm.mixing import DomainClassifier, Mixture, fit_mixture
from foldwright.llm.near_duplicates import find_near_duplicates
from foldwright.llm.personal_data import find_personal_data
from foldwright.llm.repeated_passages import remove_repeated_passages
from foldwright.llm.toxicity import ToxicityModel, fit_toxicity
from foldwright.llm.url_templates import PathTemplates, Rule

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
TOXICITY_THRESHOLD = 0.3
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Spam heuristics for fetched pages: gambling, drug and adult advertising keywords, or a high symbol ratio.
_SPAM_PATTERN = r"(?i)\b(?:casino|bets|betting|jackpot|pills|viagra|adult|porn|spam)\b"
_SYMBOLS, _MAX_SYMBOL_SHARE = "[|#$%*!]", 0.05


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _label_by_content(pages: DataFrame) -> DataFrame:
    markup = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
    symbol_count = F.regexp_count("visible", F.lit(_SYMBOLS))
    spam = F.col("visible").rlike(_SPAM_PATTERN) | (
        symbol_count > _MAX_SYMBOL_SHARE * F.length("visible")
    )
    return pages.select(
        "url", F.regexp_replace("html", markup, " ").alias("visible")
    ).select("url", spam.alias("bad"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labelled documents."""
    labels = _training_labels(spark, data_dir, "toxic", _is_held_out(4, 2))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def language_mixture(spark: SparkSession, data_dir: str, docs: DataFrame) -> Mixture:
    """Fit sampling rates for ``docs`` to match ``LANGUAGE_WEIGHTS``, using a classifier trained on language tags."""
    labelled = read_table(spark, data_dir, "documents").select(
        "text", F.col("lang").alias("domain")
    )
    return fit_mixture(docs, DomainClassifier.fit(labelled), LANGUAGE_WEIGHTS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a hash of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the corpus."""
    scores = score_with_language_model(
        read_table(spark, data_dir, "documents"), ~_is_held_out(7, 2)
    ).scores
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out(4, 2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages; return per-document word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to the content of pages with the same path template."""
    pages = read_table(spark, data_dir, "pages")
    return PathTemplates.fit(_label_by_content(pages)).judge(pages, URL_RULES)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id to keep (the largest in the group)."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of outranking a borderline one, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    labels = _training_labels(spark, data_dir, "quality", held_out)
    strengths = quality.fit_ranker(
        docs, quality.preferences_from_labels(labels)
    ).strengths(docs)
    ranked = quality.threshold_by_quantile(
        strengths, quality.calibrated_reject_share(strengths, labels)
    )
    return ranked.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, plus its sampling rate and copy count for the target mixture."""
    return language_mixture(
        spark, data_dir, read_table(spark, data_dir, "documents")
    ).rates()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking documents that share 85% of their 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=3
    )
