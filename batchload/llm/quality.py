"""Document quality scoring from text features and site-level priors.

A logistic regression on surface text features scores each document. The scores are then aggregated
by host, and by path within each host, to estimate the site's rate of good documents. Each rate is a
beta posterior that shrinks a path toward its host and a host toward the corpus, with the strength
estimated from the variance between sites (empirical Bayes). The path rate is the document's prior.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.columns import ColumnOrName, column
from batchload.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_DDL, texts
from batchload.llm.tasks import (
    Columns,
    map_texts,
    compute_run_indices,
    to_byte_buffers,
    sum_by_offsets,
)
from batchload.llm.words import Words, hash_ngrams
from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint, attach_observation

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "length",
    "word_length",
    "short_words",
    "echoed_words",
    "repeated_phrases",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

_PHRASE_WORDS = 4
_RIDGE_PENALTY = 0.1
# Prior strength as a document pseudocount. The maximum applies when sites differ only by chance.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)
_EPSILON = 1e-6


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log-odds that a text is good, with the training set's base log-odds."""

    weights: tuple[float, ...]
    intercept: float
    base_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, is_good: np.ndarray) -> TextClassifier:
        """Fit ridge logistic regression by Newton's method. A single class gives zero weights."""
        base_odds = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
        if is_good.all() or not is_good.any():
            return cls((0.0,) * len(FEATURES), base_odds, base_odds)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        design = np.column_stack([(features - mean) / scale, np.ones(len(is_good))])
        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
            hessian = (
                design.T * probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design.T @ (is_good - probs) - _RIDGE_PENALTY * coefs
            )
            coefs += step / max(1, np.abs(step).max())
        weights = coefs[:-1] / scale
        return cls(
            tuple(weights.tolist()), float(coefs[-1] - weights @ mean), base_odds
        )

    def log_odds(self) -> Column:
        terms = (F.col(name) * weight for name, weight in zip(FEATURES, self.weights))
        return sum(terms, F.lit(self.intercept))


def extract_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory for the ``host`` and ``path`` arguments."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, ``text_score``, ``host_rate``, ``path_rate``, ``score`` and ``keep`` for
    each row.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. The text classifier is
    fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id; the site
    rates use all documents. ``score`` is the probability that a document is good given its text and
    the site's other documents, and ``keep`` is true when it is at least ``threshold``.

    Null texts and texts without words score 0. A null host or path is treated as its own site. Null
    labels are ignored, and without any labels every text scores 0.5. Duplicate rows are each
    counted and produce duplicate results; rows with a null id are dropped.
    """
    return _compute_scores(docs, labels, host, path, threshold, max_examples).drop(
        "version"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Filter out the documents that ``score_quality`` rejects."""
    scores = _compute_scores(docs, labels, host, path, threshold, max_examples)
    rejected_keys = lookup_table(scores.filter(~F.col("keep")).select(DOCUMENT_KEY))
    return (
        texts(docs, row=F.struct("*"))
        .join(rejected_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def with_site_rates(scored_df: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and ``prior`` to rows of ``host``, ``path``, ``text_score``.

    ``prior`` is the leave-one-out path rate, which avoids counting the row's own score twice.
    """
    score = F.col("text_score")
    path_stats = checkpoint(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum(score).alias("good"),
            F.sum(score**2).alias("squares"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    host_stats = lookup_table(path_stats.groupBy("host").agg(*sum_exprs))
    site_stats = lookup_table(
        path_stats.join(
            host_stats.selectExpr("host", "n AS host_n", "good AS host_good"), "host"
        )
    )
    corpus_rate, host_strength, path_strength = _fit_priors(site_stats)

    def compute_posteriors(
        excluded_good: Column | int, excluded_n: int
    ) -> tuple[Column, Column]:
        def shrink_rate(
            good_col: str, count_col: str, prior_mean: Column | float, strength: float
        ) -> Column:
            return (F.col(good_col) - excluded_good + strength * prior_mean) / (
                F.col(count_col) - excluded_n + strength
            )

        host_posterior = shrink_rate("host_good", "host_n", corpus_rate, host_strength)
        return host_posterior, shrink_rate("good", "n", host_posterior, path_strength)

    host_rate, path_rate = compute_posteriors(0, 0)
    return scored_df.join(site_stats, ["host", "path"]).select(
        *scored_df.columns,
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        compute_posteriors(score, 1)[1].alias("prior"),
    )


def _fit_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths using nested ANOVA.

    Prior strength is the ratio of within-group variance to true between-group variance. Host-level
    sums are computed from path rows, weighting each path by its share of the host.
    """
    sums = site_stats.selectExpr(
        "double(sum(n)) AS n",
        "sum(good) AS good",
        "sum(squares) AS by_document",
        "sum(good * good / n) AS by_path",
        "sum(good * host_good / host_n) AS by_host",
        "count(*) AS paths",
        "round(sum(n / host_n)) AS hosts",
        "sum(double(n) * n / host_n) AS path_sizes_in_host",
        "sum(double(n) * n) AS path_sizes",
        "sum(double(n) * host_n) AS host_sizes",
    ).first()
    if not sums.paths:
        return 0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def estimate_variance(sum_squares: float, denominator: float) -> float:
        return max(sum_squares, 0) / denominator if denominator > _EPSILON else 0.0

    def estimate_strength(within_var: float, between_var: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max(within_var / between_var, lower), upper)
            if between_var > 0
            else upper
        )

    n, corpus_rate = sums.n, sums.good / sums.n
    residual_var = estimate_variance(sums.by_document - sums.by_path, n - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * residual_var,
        n - sums.path_sizes_in_host,
    )
    path_contribution = (sums.path_sizes_in_host - sums.path_sizes / n) * path_var
    host_var = estimate_variance(
        sums.by_host
        - corpus_rate * sums.good
        - (sums.hosts - 1) * residual_var
        - path_contribution,
        n - sums.host_sizes / n,
    )
    return (
        corpus_rate,
        estimate_strength(residual_var + path_var, host_var),
        estimate_strength(residual_var, path_var),
    )


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float,
    max_examples: int,
) -> DataFrame:
    texts_df = texts(docs, host=F.xxhash64(column(host)), path=F.xxhash64(column(path)))
    schema = (
        f"{DOCUMENT_KEY_DDL}, host bigint, path bigint, "
        + " float, ".join(FEATURES)
        + " float"
    )
    features = checkpoint(map_texts(texts_df, _extract_text_features, schema))
    has_words = F.col("length") > 0
    classifier = _fit_classifier(features.filter(has_words), labels, max_examples)

    log_odds = F.when(has_words, classifier.log_odds()).otherwise(-math.inf)
    scored_df = features.select(
        *DOCUMENT_KEY, "host", "path", log_odds.alias("log_odds")
    )
    scored_df = with_site_rates(
        scored_df.withColumn("text_score", _sigmoid(F.col("log_odds")))
    )
    score = F.col("text_score")
    if any(classifier.weights):
        prior_log_odds = F.log(
            (F.col("prior") + _EPSILON) / (1 - F.col("prior") + _EPSILON)
        )
        score = _sigmoid(F.col("log_odds") - classifier.base_odds + prior_log_odds)
    return scored_df.select(
        *DOCUMENT_KEY,
        "text_score",
        "host_rate",
        "path_rate",
        score.alias("score"),
        (score >= threshold).alias("keep"),
    )


def _fit_classifier(
    features: DataFrame, labels: DataFrame, max_examples: int
) -> TextClassifier:
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("good")
    ).dropna()
    observed_df, observation = attach_observation(features.join(valid_labels, "doc_id"))
    labelled_df = checkpoint(observed_df)
    # Sample by hash first so the limit only trims a few rows, however many are labelled.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(observation.get["rows"] or 1))
    sampled_df = labelled_df.filter(hash_bucket < max_examples)
    examples = (
        sampled_df.orderBy(hash_bucket, *DOCUMENT_KEY, "good")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = np.column_stack(
        [examples[name].to_numpy() for name in FEATURES]
    ).astype(np.float64)
    return TextClassifier.fit(feature_matrix, examples["good"].to_numpy())


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _extract_text_features(block: pa.RecordBatch) -> Columns:
    """Compute ``FEATURES`` for each text. These surface statistics are language-independent."""
    data, byte_offsets = to_byte_buffers(block["text"])
    features = {}
    for name, characters in _CHARACTER_CLASSES.items():
        is_member = np.isin(np.arange(256), list(characters.encode()))
        char_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_member[data]), byte_offsets)
        )
        features[name] = char_counts / np.maximum(np.diff(byte_offsets), 1)

    words = Words.of(block["text"])
    counts, hashes = words.counts, words.hashes()
    text_indices, positions = compute_run_indices(counts)
    lengths = pc.utf8_length(words.flat).to_numpy()
    is_full_ngram = positions + _PHRASE_WORDS <= counts[text_indices]
    # Pack the text index into the high bits so one sort groups duplicate n-grams within each text.
    ngram_keys = hash_ngrams(hashes, _PHRASE_WORDS)[
        np.flatnonzero(is_full_ngram)
    ] >> np.uint64(32)
    ngram_keys = np.sort(text_indices[is_full_ngram] << 32 | ngram_keys.view(np.int64))
    repeat_counts = np.bincount(
        ngram_keys[1:][np.diff(ngram_keys) == 0] >> 32, minlength=len(counts)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return sum_by_offsets(values, words.offsets) / np.maximum(counts, 1)

    features |= {
        # Saturates so that very long texts score about the same as moderately long ones.
        "length": counts / (counts + 20),
        "word_length": np.log1p(average_over_words(lengths)),
        "short_words": average_over_words(lengths <= 3),
        "echoed_words": average_over_words(
            (hashes == np.roll(hashes, 1)) & (positions > 0)
        ),
        "repeated_phrases": repeat_counts / np.maximum(counts, 1),
    }
    passthrough_cols = {name: block[name] for name in (*DOCUMENT_KEY, "host", "path")}
    return passthrough_cols | {
        name: values.astype(np.float32) for name, values in features.items()
    }
