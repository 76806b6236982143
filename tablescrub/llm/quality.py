"""Score the quality of texts, learnt from trusted good texts and unlabelled ones.

Labels say which texts are good; nothing says which of the rest are bad. The classifier
minimises the non-negative unbiased risk of positive-unlabelled learning: the loss on trusted
texts, weighted by an estimated share of good texts, plus the loss of calling unlabelled texts
bad, less what their good part adds to it, and never below zero. A text is described by the
make-up of its bytes, words and lines. The fit uses a bounded sample; scoring is one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: Texts of each kind, trusted and unlabelled, that the fit sees at most.
SAMPLE = 20_000

#: Each feature is cut at these quantiles, finer at the ends where odd texts are; the model adds up one weight per bin.
QUANTILES = (0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99, 0.995)

FEATURES = 14
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_MARKS = b"#$%&*+/<=>@[\\]^_`{|}~"


def describe(text: str) -> tuple[float, ...]:
    """The features of one text; an empty text has zeros."""
    data = text.encode("utf-8", "surrogatepass")
    words = text.split()
    if not words:
        return (0.0,) * FEATURES
    n, w = len(data), len(words)
    without = lambda chars: n - len(data.translate(None, chars))
    lines = text.split("\n")
    distinct = len(set(words))
    return (
        np.log(w), without(_LETTERS) / n, without(_UPPER) / n, without(_DIGITS) / n, without(_MARKS) / n, data.count(b"!") / w, data.count(b"|") / w,
        (data.count(b".") + data.count(b",")) / w, n / w, distinct / w ** 0.8, sum(map(eq, words, words[1:])) / w,
        1 - len(set(lines)) / len(lines), w / len(lines), sum(map(str.isupper, words)) / w,
    )


def _described(docs: DataFrame) -> DataFrame:
    """(kind, features) of rows of (kind, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [list(map(float, describe(t.as_py() or ""))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(rows, pa.list_(pa.float64()))], ["kind", "features"])

    return docs.select("kind", "text").mapInArrow(run, "kind int, features array<double>")


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The index of each feature's weight."""
    return np.stack([np.searchsorted(edges[k], x[:, k]) + k * (len(QUANTILES) + 1) for k in range(x.shape[1])], 1)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Quantile edges and weights (bias last) that minimise the non-negative risk.

    The loss is the sigmoid's: it is bounded, so a small error of the prior stays small.
    """
    both = np.concatenate((positive, unlabelled))
    edges = np.quantile(both, QUANTILES, axis=0).T
    p, u = _binned(positive, edges), _binned(unlabelled, edges)
    weights = np.zeros(edges.shape[0] * (len(QUANTILES) + 1) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def gradient(index: np.ndarray, slope: np.ndarray) -> np.ndarray:
        out = np.bincount(index.reshape(-1), np.repeat(slope, index.shape[1]), len(weights))
        out[-1] += slope.sum()
        return out / len(slope)

    for step in range(1, steps + 1):
        zp, zu = weights[p].sum(1) + weights[-1], weights[u].sum(1) + weights[-1]
        # The loss of calling unlabelled texts bad, less what the good ones among them add.
        sp, su = sigmoid(zp), sigmoid(zu)
        negative = su.mean() - prior * sp.mean()
        push = gradient(p, sp * (1 - sp))
        down = gradient(u, su * (1 - su)) - prior * push
        slope = down - prior * push if negative >= 0 else -down
        slope += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return edges, weights


def predict(model: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The score of each row of features, from 0 to 1."""
    edges, weights = model
    return 1 / (1 + np.exp(-np.clip(weights[_binned(x, edges)].sum(1) + weights[-1], -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 3) -> float:
    """The share of good texts among unlabelled ones, from the features of both.

    Whatever scores are cut off at the top, good texts pass as often as trusted ones do, so
    the unlabelled that pass, over the trusted that pass, is never below the share of good
    texts, and meets it where no bad text passes. Each half of the texts is ranked by what
    the other half teaches and cut where the upper bound of that ratio is least. A better
    share ranks better, hence the rounds.
    """
    half = lambda x, k: x[k::2] if len(x) > 1 else x
    prior = 0.5
    for _ in range(rounds):
        ratios = []
        for k in (0, 1):
            ranking = fit_positive_unlabelled(half(positive, k), half(unlabelled, k), prior)
            sp, su = (np.sort(predict(ranking, half(x, 1 - k))) for x in (positive, unlabelled))
            cuts = np.unique(sp)
            passed_p, passed_u = 1 - np.searchsorted(sp, cuts) / len(sp), 1 - np.searchsorted(su, cuts) / len(su)
            # How far shares of samples of these sizes stray, nineteen times in twenty.
            error = np.sqrt(np.log(40) / 2 / len(sp)) + np.sqrt(np.log(40) / 2 / len(su))
            best = np.argmin((passed_u + error) / passed_p)
            ratios.append(passed_u[best] / passed_p[best])
        prior = min(1.0, sum(ratios) / 2)
    return float(prior)


def keyed_share(key: str) -> Column:
    """A number from 0 to 1 for each key, fine enough to draw any share of it."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("quality")), 11) / F.lit(float(2**53))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray] | None:
    """Learn from ``labels`` (doc_id, quality) on the texts of ``docs``; None without a good text.

    Labels that contradict each other for one id, null ones and those of bad texts are
    ignored: the share of good texts is estimated from the unlabelled ones. Samples are drawn
    by hash, so reruns agree.
    """
    clean = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    good = materialise(clean.where("quality = 1").select("doc_id"), "quality-labels")
    n_good = good.count()
    if not n_good:
        return None
    drawn = lambda share: keyed_share("doc_id") < F.lit(float(share))
    trusted = small_side(materialise(good.where(drawn(sample / n_good)), "quality-trusted"))
    texts = docs.select("doc_id", "text")
    rows = texts.join(trusted, "doc_id", "left_semi").select(F.lit(1).alias("kind"), "text").unionByName(
        texts.where(drawn(sample / max(1, docs.count()))).select(F.lit(0).alias("kind"), "text")
    )
    table = _described(rows).toArrow()  # at most about twice ``sample`` rows of a few numbers
    kind = table.column("kind").to_numpy()
    x = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    if not (kind == 1).any() or not (kind == 0).any():
        return None
    positive, unlabelled = x[kind == 1], x[kind == 0]
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text); higher is better.

    Null texts count as empty and get the model's score for an empty text; without a model
    every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model and batch.num_rows:
                scores = predict(model, np.array([describe(t.as_py() or "") for t in batch.column("text")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
