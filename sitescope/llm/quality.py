"""Score text quality with logistic regression on hashed word n-grams.

Training follows the regularised leader: each weight is the closed-form minimiser of all past
gradients plus an L1 and an L2 penalty, so rare n-grams stay at zero. Scores are sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescope.llm import kernels as K

#: Hashed features; the last weight is the bias.
BITS = 18
ALPHA, BETA, L1, L2 = 0.3, 0.1, 0.02, 0.1
EPOCHS, STEP_ROWS = 4, 16


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature and value of every distinct feature of each document; the values of one have length 1.

    A word is a run of letters and digits or a run of signs, in its own case; features are single
    words and pairs of neighbours. A word followed by itself is one feature, whatever the word.
    """
    starts, ends, bounds = K.words(data, offsets, K.MIXED)
    one = K.word_hashes(data, starts, ends)
    pairs = K.full_windows(bounds, 2)
    two = np.where(one[pairs] == one[pairs + 1], np.uint64(0), K.range_hashes(one, pairs, pairs + 2))
    doc = np.searchsorted(bounds, np.concatenate([np.arange(len(one)), pairs]), "right") - 1
    slot = np.concatenate([one, two]) >> np.uint64(64 - BITS)
    keys, n = np.unique((doc.astype(np.uint64) << np.uint64(BITS)) | slot, return_counts=True)
    doc, slot = (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
    value = np.log1p(n)
    return doc, slot, value / np.sqrt(np.bincount(doc, value**2, len(offsets) - 1))[doc]


def _probability(weights: np.ndarray, doc: np.ndarray, slot: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.bincount(doc, weights[slot] * value, n) + weights[-1], -30, 30)))


def train(texts: pa.ChunkedArray, labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after so many passes over the rows, a few rows a step."""
    z, squares, weights = (np.zeros((1 << BITS) + 1) for _ in range(3))
    data, offsets = K.text_bytes(texts)
    for _ in range(epochs):
        for first in range(0, len(labels), STEP_ROWS):
            cuts = offsets[first : first + STEP_ROWS + 1]
            doc, slot, value = features(data[cuts[0] : cuts[-1]], cuts - cuts[0])
            miss = _probability(weights, doc, slot, value, len(cuts) - 1) - labels[first : first + STEP_ROWS]
            used, back = np.unique(slot, return_inverse=True)
            used = np.append(used, len(weights) - 1)
            gradient = np.append(np.bincount(back, miss[doc] * value, len(used) - 1), miss.sum())
            grown = squares[used] + gradient**2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(squares[used])) / ALPHA * weights[used]
            squares[used] = grown
            over = np.maximum(np.abs(z[used]) - L1, 0)
            weights[used] = -np.sign(z[used]) * over / ((BETA + np.sqrt(grown)) / ALPHA + L2)
    return weights.astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> np.ndarray:
    """Weights fitted to at most max_rows labelled documents, those whose ids have the smallest hashes.

    Rows whose quality is not 0 or 1, or that match no document, teach nothing; of a repeated id each
    row counts. Without any usable row all weights are 0 and every score is 0.5.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "text", "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (taken := list(batches)):
            return
        table = pa.Table.from_batches(taken).sort_by([("at", "ascending"), ("text", "ascending")])
        yield pa.RecordBatch.from_arrays([pa.array([train(table["text"], table["quality"].to_numpy()).tobytes()])], ["weights"])

    fitted = rows.withColumn("quality", F.col("quality").cast("long")).repartition(1).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns and rows of documents plus ``quality_score``, from 0 (poor) to 1; it replaces a column of that name.

    A null or empty text has no words and gets the score of the bias alone.
    """
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.astype(np.float64)
        for batch in batches:
            scores = [np.zeros(0)]
            for *_, data, offsets in K.chunks(*K.text_bytes(batch.column("text"))):
                scores.append(_probability(weights, *features(data, offsets), len(offsets) - 1))
            yield batch.append_column("quality_score", pa.array(np.concatenate(scores)))

    schema = T.StructType([*documents.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return documents.mapInArrow(score, schema)
