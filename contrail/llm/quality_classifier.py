"""Score documents for quality with a kernel ridge classifier over text statistics.

A Gaussian kernel over a short vector of statistics is approximated by random Fourier
features. Every partition sums its part of the normal equations, Spark adds the parts up,
and the ridge weights solve the totals. Isotonic regression turns raw scores into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from contrail.llm.columns import bounded_batches, packed, persisted

#: Number of random Fourier features, width of the kernel in standard deviations, ridge penalty per row.
FEATURES, WIDTH, PENALTY = 256, 4.0, 1e-3
#: Smallest standard deviation taken for a statistic, so that nearly constant ones do not dominate.
MIN_SPREAD = 0.05
#: Raw scores are calibrated in this many steps between -0.5 and 1.5.
CALIBRATION_STEPS = 400

_SYMBOLS = np.array([chr(c) in "#*$%&|<>{}[]\\^~=+_@/" for c in range(256)])
_UPPER = np.array([65 <= c <= 90 for c in range(256)])
_LOWER = np.array([97 <= c <= 122 for c in range(256)])
_DIGITS = np.array([48 <= c <= 57 for c in range(256)])
_LINE = re.compile(rb"[^\n]*[^\s][^\n]*")
N_STATISTICS = 11


def text_statistics(text: str) -> list[float]:
    """Statistics of one whole text; shares are damped so that short texts stay near zero."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n, size = len(words), len(raw)
    lines = _LINE.findall(raw)
    upper, lower = counts[_UPPER].sum(), counts[_LOWER].sum()
    return [
        np.log1p(n),
        (sum(map(len, words)) + 50) / (n + 10),
        np.sqrt(counts[_SYMBOLS].sum() / (size + 50)),
        upper / (upper + lower + 20),
        np.sqrt(counts[33] / (n + 10)),
        np.sqrt(counts[_DIGITS].sum() / (size + 50)),
        counts[128:].sum() / (size + 50),
        (counts[44] + counts[46]) / (n + 10),
        (n - len(set(words))) / (n + 10) / (1 + np.log1p(n)),
        (n - len(set(zip(words, words[1:])))) / (n + 10),
        (len(lines) - len(set(lines))) / (len(lines) + 3),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted classifier; a few hundred numbers, small enough to ship with every task."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def step(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.expand(statistics) @ self.weights
        return np.clip((raw + 0.5) / 2 * CALIBRATION_STEPS, 0, CALIBRATION_STEPS - 1).astype(int)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return self.levels[self.step(statistics)]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, N_STATISTICS)


def _statistics(rows: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the statistics of each text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([text_statistics(value.as_py() or "") for value in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), values], names=["row", "statistics"])
    return bounded_batches(rows).mapInArrow(compute, rows.select("row").schema.add("statistics", ArrayType(DoubleType())))


def _isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of positives, by pooling neighbours that violate the order."""
    blocks: list[list[float]] = []
    for positive, count in zip(positives, counts):
        blocks.append([positive, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(width), positive / max(count, 1e-9)) for positive, count, width in blocks])


def fit_quality_model(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on every document that ``labels`` (columns ``doc_id`` and ``label``, 0 or 1) covers.

    Null labels and ids are ignored and repeated rows count as often as they occur. Without any
    labelled document all scores are 1.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("row"), F.col(label).cast("double").alias("label"))
    rows = _statistics(documents.select(F.col(doc_id).alias("row"), F.col(text).alias("text")))
    fitted = persisted(rows.join(known, "row").select("statistics", "label"), "quality-training")

    own = [F.get("statistics", F.lit(i)) for i in range(N_STATISTICS)]
    summary = fitted.agg(F.count("*"), *[F.avg(x) for x in own], *[F.stddev_pop(x) for x in own]).first()
    rng = np.random.default_rng(seed)
    zero = np.zeros(FEATURES + 1)
    n = summary[0]
    model = QualityModel(
        np.array([x or 0.0 for x in summary[1:1 + N_STATISTICS]]),
        np.maximum([x or 0.0 for x in summary[1 + N_STATISTICS:]], MIN_SPREAD),
        rng.normal(size=(N_STATISTICS, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES), zero, np.ones(CALIBRATION_STEPS))
    if not n:
        return model

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            expanded = model.expand(_matrix(batch))
            total += expanded.T @ np.hstack([expanded, batch.column("label").to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(list(total))], names=["line", "sums"])

    parts = fitted.mapInArrow(partial_sums, "line int, sums array<double>")
    sums = (parts.select("line", F.posexplode("sums")).groupBy("line", "pos").agg(F.sum("col"))).collect()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for line, column, value in sums:
        total[line, column] = value
    weights = np.linalg.solve(total[:, :-1] + PENALTY * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])
    model = QualityModel(model.centre, model.spread, model.directions, model.phases, weights, model.levels)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.step(_matrix(batch)), pa.int32()), batch.column("label")], names=["step", "label"])

    positives, counts = np.zeros(CALIBRATION_STEPS), np.zeros(CALIBRATION_STEPS)
    for step, positive, count in (fitted.mapInArrow(steps, "step int, label double").groupBy("step")
                                  .agg(F.sum("label"), F.count("*")).collect()):
        positives[step], counts[step] = positive, count
    seen = np.flatnonzero(counts)
    levels = np.interp(np.arange(CALIBRATION_STEPS), seen, _isotonic(positives[seen], counts[seen]))
    return QualityModel(model.centre, model.spread, model.directions, model.phases, weights, levels)


def score_documents(documents: DataFrame, model: QualityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Score every whole text: ``document`` (the ``carry`` columns, default all, as a struct) and ``score``.

    Scores run from 0 to 1; higher means label 1 is likelier. Null text scores as empty text.
    """
    rows = documents.select(packed(documents, carry).alias("document"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_statistics(value.as_py() or "") for value in batch.column("text")]).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(model.score(values), pa.float64())], names=["document", "score"])

    return bounded_batches(rows).mapInArrow(score, rows.select("document").schema.add("score", DoubleType()))
