"""Quality classifier: averaged subword embeddings with a softmax, trained by stochastic gradient descent.

A text is the average of the vectors of its words and character n-grams, which are hashed into a fixed table; a
word that repeats the one before it also counts as the shared word "again". Because the average and the output
layer are both linear, a trained table folds into one weight for each hash slot, and scoring is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm import wordscan
from intentlake.llm.labelled import fold_of, labelled_texts
from intentlake.sources.tables import load

SLOTS = 1 << 17
GRAM_BYTES = (3, 4)
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.5
#: Labelled documents that the model is fitted on; the fit runs in one task.
TRAINING_ROWS = 4000
HELD_OUT_FOLDS = 5
GOOD_FROM = 0.3
#: Texts scanned at a time, and rows handed back at a time, when documents are scored.
SCANNED_BYTES = 1 << 19
RESULT_ROWS = 500


@dataclass
class QualityModel:
    """The logit of label 1 is ``bias`` plus the mean weight of a text's words and n-grams."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array, chunk_bytes: int = wordscan.CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hash slots of all words and character n-grams of runs of rows, in row order, with the row of each."""
    for _, _, data, bounds in wordscan.text_chunks(texts, chunk_bytes):
        words = wordscan.find_words(data, bounds, lower=False)
        total = wordscan.prefix_hash(data)
        hashes = wordscan.slice_hash(total, words.start, words.end)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1]))
        slots = [hashes % np.uint64(SLOTS), np.zeros(len(again), dtype=np.uint64)]
        rows = [words.row, words.row[again]]
        row_of_byte = np.repeat(np.arange(words.rows), np.diff(bounds))
        for size in GRAM_BYTES:
            start = np.flatnonzero(row_of_byte[:-size + 1] == row_of_byte[size - 1:])
            slots.append(wordscan.slice_hash(total, start, start + size) % np.uint64(SLOTS))
            rows.append(row_of_byte[start])
        yield np.concatenate(slots).astype(np.int64), np.concatenate(rows), words.rows


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per labelled text: its distinct slots and the share of each among its features."""
    for batch in batches:
        slots, shares = [], []
        for slot, row, rows in features(batch["text"]):
            keys, counts = np.unique(row * SLOTS + slot, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(rows + 1) * SLOTS)
            for start, end in zip(bounds[:-1], bounds[1:]):
                slots.append((keys[start:end] % SLOTS).astype(np.int32).tobytes())
                shares.append((counts[start:end] / max(counts[start:end].sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"],
                                          "slots": pa.array(slots, pa.binary()), "shares": pa.array(shares, pa.binary())})


def fit(labels: np.ndarray, slots: list[np.ndarray], shares: list[np.ndarray], seed: int = 7) -> QualityModel:
    """Stochastic gradient descent on the log loss, one text at a time, with a falling learning rate."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (SLOTS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = EPOCHS * len(labels)
    for step, i in enumerate(np.concatenate([random.permutation(len(labels)) for _ in range(EPOCHS)])
                             if len(labels) else ()):
        rate = LEARNING_RATE * (1 - step / steps)
        inputs = vectors[slots[i]]
        hidden = np.einsum("i,ij->j", shares[i], inputs)
        logits = np.einsum("i,ij->j", hidden, output) + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = np.einsum("ij,j->i", output, error)
        output -= rate * np.outer(hidden, error)
        bias -= 0.1 * rate * error
        # Each vector moves by the share of its slot, scaled so that a text moves its own average by a full step.
        scale = rate / max(float(np.einsum("i,i", shares[i], shares[i])), 1e-9)
        vectors[slots[i]] = inputs - min(scale, 50 * rate) * np.outer(shares[i], back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def _fit_group(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    model = fit(np.array(table["label"].to_pylist(), dtype=np.int64),
                [np.frombuffer(x.as_buffer(), np.int32) for x in table["slots"]],
                [np.frombuffer(x.as_buffer(), np.float32) for x in table["shares"]])
    return pa.table({"weights": pa.array([model.weights.astype(np.float32).tobytes()], pa.binary()),
                     "bias": pa.array([model.bias])})


def train_quality_model(examples: DataFrame) -> QualityModel:
    """Fit on the rows of ``examples`` (``id``, ``label`` 0 or 1, ``text``), which must be few enough for one task.

    Without any example every text scores one half.
    """
    kind = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInArrow(_examples, f"id {kind}, label int, slots binary, shares binary")
    fitted = rows.groupBy(F.lit("all")).applyInArrow(_fit_group, "weights binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(SLOTS, dtype=np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def _score(shipped, kept: list[str], text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shipped.value.weights.astype(np.float64), shipped.value.bias
        for batch in (b.slice(i, RESULT_ROWS) for b in batches for i in range(0, max(b.num_rows, 1), RESULT_ROWS)):
            scores = [np.zeros(0)]
            for slot, row, rows in features(batch[text], SCANNED_BYTES):
                mean = np.bincount(row, weights[slot], rows) / np.maximum(np.bincount(row, minlength=rows), 1)
                scores.append(1 / (1 + np.exp(-np.clip(mean + bias, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(np.concatenate(scores))], [*kept, "score"])
    return score


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is of good quality, to the columns ``keep``.

    One row per document row, with all columns if ``keep`` is not given; a column named ``score`` is replaced. Null and
    empty texts score what the model says of a text without features. Only the text is looked at.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c != "score"]
    schema = documents.select(*kept).schema.add("score", "double")
    # A text that is kept anyway goes to Python once.
    rows = documents.select(*kept, *([] if text in kept else [text]))
    return rows.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(model), kept, text), schema)


def corpus_model(documents: DataFrame, base_dir: str) -> QualityModel:
    """The model fitted on those of ``documents`` that have a label and are outside the held-out fold."""
    spark = documents.sparkSession
    labels = load(spark, base_dir, "labels").filter(fold_of("doc_id", HELD_OUT_FOLDS) != 0)
    return train_quality_model(labelled_texts(documents, labels, "quality", TRAINING_ROWS))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, and whether it was held out from training."""
    documents = load(spark, base_dir, "documents")
    scored = score_quality(documents, corpus_model(documents, base_dir), keep=["doc_id"])
    return scored.select("doc_id", (fold_of("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
