"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of a hashed character n-gram in the whole text.  It is scaled by
the log ratio of its frequencies in toxic and in other labelled texts, which lets a few
labels tell a telling n-gram from a rare one; a logistic regression then weighs the scaled
features.  The model is fitted on the Spark driver from a bounded sample of labelled rows
and is one array of fixed size, which scores texts of any number and length on the executors.

Defined cases: a missing or empty text has no features and scores as the model's prior.
Rows without a label are not learnt from.  With labels of one kind only, every score is
that kind's share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import labelled_sample, read_corpus, whole_text
from nowcast.llm.text_features import present, runs

NGRAMS = (4, 6)
BITS = 19
#: Labelled rows of each kind that a model is fitted on; those with the lowest hash are taken.
SAMPLE = 2_500
#: N-grams in fewer sampled texts, or about as frequent in either kind, carry no evidence.
MIN_TEXTS = 20
MIN_LOG_RATIO = 1.0
SMOOTHING = 1.0
RIDGE = 0.002
STEPS = 150
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str], wanted: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; ``wanted`` flags the weights that are not 0."""
        pairs = present(texts, NGRAMS, BITS, wanted)
        evidence = np.bincount(pairs >> BITS, weights=self.weights[pairs & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + evidence, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """A model from labelled texts, weighted so that toxic ones make up ``toxic_share`` as in the corpus."""
    size = 1 << BITS
    weights = np.zeros(size, dtype=np.float32)
    if not 0 < toxic_share < 1 or toxic.all() or not toxic.any():
        prior = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    # Count all n-grams run by run, then hold only the telling ones of all texts at once.
    in_toxic, in_other = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for first, part in runs(texts):
        pairs = present(part, NGRAMS, BITS)
        rows, grams = first + (pairs >> BITS), pairs & (size - 1)
        in_toxic += np.bincount(grams[toxic[rows]], minlength=size)
        in_other += np.bincount(grams[~toxic[rows]], minlength=size)
    rate = [(n + SMOOTHING) / (k.sum() + 2 * SMOOTHING) for n, k in ((in_toxic, toxic), (in_other, ~toxic))]
    ratio = np.log(rate[0] / rate[1])
    ratio[(in_toxic + in_other < MIN_TEXTS) | (np.abs(ratio) < MIN_LOG_RATIO)] = 0.0
    pairs = present(texts, NGRAMS, BITS, ratio != 0)
    rows, grams = pairs >> BITS, pairs & (size - 1)

    # Accelerated gradient descent on the weighted logistic loss of the scaled features.
    importance = np.where(toxic, toxic_share / toxic.sum(), (1 - toxic_share) / (~toxic).sum())
    values = ratio[grams]
    w, ahead, bias = np.zeros(size), np.zeros(size), float(np.log(toxic_share / (1 - toxic_share)))
    norm = np.bincount(rows, weights=values**2, minlength=len(texts))
    step = 4.0 / (np.average(norm, weights=importance) + 4 * RIDGE)
    for k in range(STEPS):
        margin = np.bincount(rows, weights=values * ahead[grams], minlength=len(texts)) + bias
        error = importance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        gradient = np.bincount(grams, weights=error[rows] * values, minlength=size) + RIDGE * ahead
        before, w = w, ahead - step * gradient
        ahead = w + k / (k + 3) * (w - before)
        bias -= error.sum()
    return ToxicityModel((w * ratio).astype(np.float32), bias)


def fit_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1), taking at most ``SAMPLE`` of each kind."""
    counts, sample = labelled_sample(docs, labels.withColumn("toxic", F.col("toxic") > 0), "toxic", SAMPLE)
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit(sample["text"].to_pylist(), sample["kind"].to_numpy() == 1, share)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row."""

    def scorer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = model.weights != 0
        for batch in batches:
            scores = pa.array(model.score(batch["text"].to_pylist(), wanted))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scorer, f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_on(docs, labels)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
