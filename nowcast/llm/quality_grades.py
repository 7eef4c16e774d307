"""Quality classifier on graded ratings: ordinal regression with a cumulative logit link.

One weight per hashed text feature is shared by all grades, and ordered thresholds cut the
weighted sum into grades: P(grade <= k) = 1 / (1 + exp(sum - threshold_k)).  A text gets its
expected grade, for ranking, and the probability of reaching a wanted grade, for selection.

Features are character n-grams, n-grams of the text's shape (letters and digits as
classes), and how far the text repeats itself.  The model is fitted on the Spark driver from
a bounded sample of rated rows and has a fixed size; scoring runs on the executors.

Defined cases: a missing or empty text has no features and gets the sample's usual grades.
Unrated rows are not learnt from.  With ratings of one grade only, every text gets it; without
any, every text gets grade 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import labelled_sample, read_corpus, whole_text
from nowcast.llm.text_features import present, repeated_share, runs

BITS = 18
WORDING, SHAPE = (6,), (3,)
#: Rated rows of each grade that a model is fitted on; those with the lowest hash are taken.
SAMPLE = 2_000
MIN_TEXTS = 60
MIN_LOG_RATIO = 1.5
RIDGE = 0.002
STEPS = 250
#: Levels of repetition, each a feature of its own.
LEVELS = np.linspace(0.1, 0.9, 9)


def features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature), each once: wording, then shape, then levels of repetition."""
    size = 1 << BITS
    found = []
    for part, (ngrams, shaped) in enumerate(((WORDING, False), (SHAPE, True))):
        pairs = present(texts, ngrams, BITS, None if wanted is None else wanted[part * size : (part + 1) * size], shaped)
        found.append((pairs >> BITS, (pairs & (size - 1)) + part * size))
    text, level = np.nonzero(repeated_share(texts)[:, None] >= LEVELS)
    found.append((text, level + 2 * size))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass(frozen=True)
class GradeModel:
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: list[str], wanted: np.ndarray) -> np.ndarray:
        """For each text, the probability of each grade."""
        rows, columns = features(texts, wanted)
        total = np.bincount(rows, weights=self.weights[columns], minlength=len(texts))
        return np.diff(_at_most(total, self.thresholds), axis=1)


def _at_most(total: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade <= k) for k from below the lowest grade (0) to the highest (1)."""
    inner = 1 / (1 + np.exp(np.clip(total[:, None] - thresholds, -30, 30)))
    return np.hstack([np.zeros((len(total), 1)), inner, np.ones((len(total), 1))])


def fit(texts: list[str], grade: np.ndarray, shares: dict[int, float]) -> GradeModel:
    """A model from rated texts, weighted so that each grade has its share of the corpus."""
    grades = sorted(shares)
    size = 2 * (1 << BITS) + len(LEVELS)
    prior = np.cumsum([shares[g] for g in grades])[:-1]
    thresholds = np.log(prior / (1 - prior))
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(size), thresholds)
    level = np.searchsorted(grades, grade)

    # Keep features whose frequency differs between grades; the others only cost time and memory.
    counts = np.zeros((len(grades), size), dtype=np.int64)
    for first, part in runs(texts):
        rows, columns = features(part)
        counts += [np.bincount(columns[level[first + rows] == k], minlength=size) for k in range(len(grades))]
    rates = (counts + 1) / (np.bincount(level, minlength=len(grades))[:, None] + 2)
    telling = (counts.sum(axis=0) >= MIN_TEXTS) & (np.log(rates.max(axis=0) / rates.min(axis=0)) >= MIN_LOG_RATIO)
    rows, columns = features(texts, telling)
    kept = telling[columns]
    rows, columns = rows[kept], columns[kept]

    importance = np.array([shares[g] for g in grades])[level] / np.bincount(level, minlength=len(grades))[level]
    step = 4.0 / (np.average(np.bincount(rows, minlength=len(texts)), weights=importance) + 4 * RIDGE)
    w, ahead, each = np.zeros(size), np.zeros(size), np.arange(len(texts))
    for k in range(STEPS):
        below = _at_most(np.bincount(rows, weights=ahead[columns], minlength=len(texts)), thresholds)
        slope = below * (1 - below)
        p = np.maximum(below[each, level + 1] - below[each, level], 1e-9)
        # Derivatives of -log P(own grade) by the weighted sum and by the thresholds around the grade.
        error = importance * (slope[each, level + 1] - slope[each, level]) / p
        gradient = np.bincount(columns, weights=error[rows], minlength=size) + RIDGE * ahead
        upper = np.bincount(level, weights=importance * slope[each, level + 1] / p, minlength=len(grades))[:-1]
        lower = np.bincount(level, weights=importance * slope[each, level] / p, minlength=len(grades))[1:]
        before, w = w, ahead - step * gradient
        ahead = w + k / (k + 3) * (w - before)
        thresholds = np.maximum.accumulate(thresholds + upper - lower)
    return GradeModel(grades, w, thresholds)


def fit_on(docs: DataFrame, ratings: DataFrame) -> GradeModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``grade`` (an integer), taking at most ``SAMPLE`` of each grade."""
    counts, sample = labelled_sample(docs, ratings, "grade", SAMPLE)
    drawn = set(sample["kind"].to_pylist())
    counts = {g: n for g, n in counts.items() if g in drawn} or {0: 1}
    return fit(sample["text"].to_pylist(), sample["kind"].to_numpy(), {g: n / sum(counts.values()) for g, n in counts.items()})


def grade_texts(docs: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tail_probability`` (of grade ``least`` or more) of every row."""
    values = np.array(model.grades, dtype=np.float64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = model.weights != 0
        for batch in batches:
            p = model.probabilities(batch["text"].to_pylist(), wanted)
            columns = [batch["doc_id"], pa.array(p @ values), pa.array(p[:, values >= least].sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, expected_grade double, tail_probability double"
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(score, schema)


def document_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of every document: 0 poor, 1 well formed but toxic, 2 well formed; well-formed ones are kept.

    A quarter of the documents is ``held_out``: their labels are not learnt from, so they show how well the model grades.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_corpus(spark, data_dir, "labels").where("quality IS NOT NULL AND toxic IS NOT NULL").where(~held_out)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") > 0, 1).otherwise(2)
    model = fit_on(docs, labels.select("doc_id", grade.alias("grade")))
    graded = grade_texts(docs, model, least=1)
    return graded.withColumn("kept", F.col("tail_probability") >= 0.5).withColumn("held_out", held_out)
