"""Corpus resampling to target domain weights, using probabilistic domain assignments.

A naive Bayes classifier trained on a labelled table gives every document a posterior over the domains. A document
with ``t`` tokens sampled at rate ``r`` is expected to add ``r * t * posterior`` tokens to each domain. Projected
gradient descent fits the rates by least squares: each step runs one aggregation, then updates every document's rate
and clips it to the allowed range. Each step collects only one value per domain to the driver.

Rows are processed only with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright import storage
from foldwright.llm.corpus import materialize, text_or_empty, texts
from foldwright.plans.concurrency import shuffle_partitions

# The classifier has at most NUM_BUCKETS rows of MAX_DOMAINS values, so it can always be broadcast.
NUM_BUCKETS = 1 << 16
MAX_DOMAINS = 32
ROWS_PER_RUN = 100_000
_POOLED_SHARE = 0.1
_STEPS_PER_TABLE = 10


def _tokenize() -> Column:
    return F.split(text_or_empty(), r"\s+")


def _bucket() -> Column:
    return F.when(
        F.col("word") != "", F.pmod(F.hash("word"), F.lit(NUM_BUCKETS))
    ).alias("bucket")


def _collect_sums(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    return np.array(
        [total or 0 for total in df.agg(*map(F.sum, terms)).first()] if terms else [],
        float,
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times. Large counts are split into bounded chunks and spread across tasks."""
    offsets = F.expr(f"explode(sequence({ROWS_PER_RUN}L, n_rows - 1, {ROWS_PER_RUN}L))")
    extra_chunks = df.filter(F.col("n_rows") > ROWS_PER_RUN).withColumn(
        "start", offsets
    )
    extra_chunks = extra_chunks.repartition(shuffle_partitions(df), "variant", "start")
    chunks = df.withColumn("start", F.lit(0).cast("long")).union(extra_chunks)
    return chunks.withColumn(
        "row", F.expr(f"explode(sequence(1, least(n_rows - start, {ROWS_PER_RUN})))")
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``evidence`` holds a log-likelihood ratio per bucket and domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, max_labelled: int = 20_000) -> DomainClassifier:
        """Train on a hash-based sample of at most ``max_labelled`` distinct ``(text, domain)`` rows.

        Rows with a null domain are dropped; if no rows remain, the classifier has no domains.
        """
        rows = labelled.select(
            text_or_empty().alias("text"), F.col("domain").cast("string")
        ).dropna()
        rows = rows.withColumn("lot", F.xxhash64("text", "domain"))
        hash_cutoff = (
            rows.select("lot")
            .distinct()
            .orderBy("lot")
            .limit(max_labelled)
            .agg(F.max("lot"))
            .first()[0]
        )
        sample = materialize(
            rows.filter(F.col("lot") <= (hash_cutoff or 0)).distinct(), "domain-sample"
        )
        domain_sizes = sorted(
            sample.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
        )
        if len(domain_sizes) > MAX_DOMAINS:
            raise ValueError(f"More than {MAX_DOMAINS} domains")
        domains = tuple(domain for domain, _ in domain_sizes)

        words = sample.select("domain", F.explode(_tokenize()).alias("word")).filter(
            "word != ''"
        )
        by_domain = [F.count_if(F.col("domain") == domain) for domain in domains]
        counts = materialize(
            words.groupBy(_bucket()).agg(F.array(F.count("*"), *by_domain).alias("n")),
            "domain-words",
        )
        count_cols = [F.col("n")[i] for i in range(len(domains) + 1)]
        pooled_freq, *freqs = (
            col / max(total, 1.0)
            for col, total in zip(
                count_cols, _collect_sums(counts, count_cols).tolist()
            )
        )
        evidence = F.array(
            *(
                F.log((1 - _POOLED_SHARE) * freq / pooled_freq + _POOLED_SHARE)
                for freq in freqs
            )
        )
        log_priors = tuple(np.log([size for _, size in domain_sizes]).tolist())
        return cls(
            domains, log_priors, counts.select("bucket", evidence.alias("evidence"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        self.evidence.write.parquet(storage.join(path, "evidence"))
        storage.write_json(
            spark,
            storage.join(path, "domains.json"),
            dict(zip(self.domains, self.log_priors)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DomainClassifier:
        """Load a saved classifier."""
        log_priors = storage.read_json(spark, storage.join(path, "domains.json"))
        return cls(
            tuple(log_priors),
            tuple(log_priors.values()),
            spark.read.parquet(storage.join(path, "evidence")),
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, variant, n_rows, n_tokens, posterior)``, deduplicated by id and text.

        ``n_rows`` counts the input rows in each group. Words are not independent, so their summed evidence is divided
        by the square root of the token count. A text with no words gets the prior.
        """
        words = texts(docs).select(
            "doc_id", "variant", F.posexplode(_tokenize()).alias("place", "word")
        )
        words = words.select("doc_id", "variant", "place", _bucket()).join(
            F.broadcast(self.evidence), "bucket", "left"
        )
        domain_indices = range(len(self.domains))
        totals = words.groupBy("doc_id", "variant").agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("bucket").alias("tokens"),
            *(
                F.sum(F.coalesce(F.col("evidence")[i], F.lit(0.0))).alias(
                    f"evidence_{i}"
                )
                for i in domain_indices
            ),
        )
        damping = F.sqrt(
            F.greatest(F.col("tokens").cast("double") * F.col("n_rows"), F.lit(1.0))
        )
        logits = [
            F.col(f"evidence_{i}") / damping + self.log_priors[i]
            for i in domain_indices
        ]
        return totals.withColumn(
            "logits", F.array(*logits).cast("array<double>")
        ).selectExpr(
            "doc_id",
            "variant",
            "n_rows",
            "tokens DIV n_rows AS n_tokens",
            "transform(logits, own -> 1 / aggregate(logits, 0D, (sum, other) -> sum + exp(other - own))) AS posterior",
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    fitted: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def _with_copies(self, seed: int) -> DataFrame:
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "variant"), 11
        ) / float(1 << 53)
        return self.fitted.withColumn(
            "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
        )

    def rates(self, seed: int = 42) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``domain``, ``posterior``, ``rate`` and ``copies`` for each input row.

        ``posterior`` follows the order of ``target_tokens``, and ``domain`` is its argmax (the first one on ties).
        ``copies`` is the rate stochastically rounded using a hash of the document, so it is unbiased.
        """
        domain_names = F.lit(list(self.target_tokens)).cast("array<string>")
        domain = F.get(
            domain_names,
            F.expr("int(array_position(posterior, array_max(posterior)) - 1)"),
        )
        rows = _replicate_rows(self._with_copies(seed))
        return rows.select(
            "doc_id", "n_tokens", domain.alias("domain"), "posterior", "rate", "copies"
        )

    def resample(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Repeat each row that the rates were fitted on ``copies`` times, preserving all columns."""
        sampled = (
            self._with_copies(seed)
            .filter("copies > 0")
            .select("doc_id", "variant", "copies")
        )
        rows = docs.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.hash(text_or_empty()).alias("variant"),
        )
        join_condition = rows["doc_id"].eqNullSafe(sampled["doc_id"]) & (
            rows["variant"] == sampled["variant"]
        )
        return rows.join(sampled, join_condition).selectExpr(
            "inline(array_repeat(row, copies))"
        )


def _target_shares(weights: Mapping[str, float], domains: Sequence[str]) -> np.ndarray:
    if not all(0 <= weight < np.inf for weight in weights.values()) or not sum(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    shares = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if domains and not shares.any():
        raise ValueError(f"No weight for any of the labelled domains {list(domains)}")
    return shares / shares.sum() if domains else shares


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> Mixture:
    """Fit per-document sampling rates in [0, ``max_rate``] that split ``total_tokens`` across domains by ``weights``.

    Tokens are whitespace-separated words, and ``total_tokens`` defaults to the input's token count. Weights are
    normalized over the classifier's domains; a domain with no weight has a target of zero. If a domain has too few
    documents, they are sampled at ``max_rate``; see ``expected_tokens``. Null or empty text has no tokens, and its rate
    is computed with the prior as its posterior. With no domains or no tokens, all rates are equal.
    """
    if not max_rate > 0 or (total_tokens or 0) < 0:
        raise ValueError("max_rate must be positive and total_tokens not negative")
    shares = _target_shares(weights, classifier.domains)
    df = materialize(classifier.posteriors(docs), "domain-posteriors")
    tokens = F.expr("n_rows * n_tokens")
    posterior = [F.col("posterior")[i] for i in range(len(shares))]
    argmax_probs = [
        F.when(prob == F.array_max("posterior"), prob) for prob in posterior
    ]
    sums = _collect_sums(df, [tokens * prob for prob in [1, *posterior, *argmax_probs]])
    [input_tokens], available, in_domain = np.split(sums, [1, 1 + len(shares)])
    budget = input_tokens if total_tokens is None else total_tokens
    initial_rate = float(min(budget / input_tokens if input_tokens else 1, max_rate))
    # Cap each target at what upsampling the domain's own documents can supply. A higher target would oversample
    # ambiguous documents from other domains.
    targets = np.minimum(
        shares * budget, max_rate * in_domain + initial_rate * (available - in_domain)
    )

    df, expected = df.withColumn("rate", F.lit(initial_rate)), available * initial_rate
    for step in range(1, max_steps + 1):
        # Dividing each domain's squared error by its token count makes 1 a safe step size for rare and common domains.
        residuals = ((targets - expected) / np.maximum(available, 1)).tolist()
        updated_rate = F.col("rate") + sum(
            residual * prob for residual, prob in zip(residuals, posterior)
        )
        df = df.withColumn(
            "rate",
            F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))),
        )
        if step % _STEPS_PER_TABLE == 0:
            df = materialize(df, "mixture-rates")
        previous, expected = expected, _collect_sums(
            df, [F.col("rate") * tokens * prob for prob in posterior]
        )
        if (
            min(np.abs(expected - targets).sum(), np.abs(expected - previous).sum())
            <= tolerance * budget
        ):
            break
    return Mixture(
        df,
        *(
            dict(zip(classifier.domains, values.tolist()))
            for values in (shares * budget, expected)
        ),
    )
