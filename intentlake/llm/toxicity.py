"""Toxicity scores by the nearest labelled examples.

Texts are TF-IDF vectors over all words, and beginnings of words, of the labelled examples. Terms that are more common
among toxic examples weigh more, so that likeness in what makes a text toxic counts above likeness in topic; no term is
left out, so a copy of an example is found whatever its words are. The most similar examples by cosine are found
exactly: terms that many examples hold are one matrix product for a group of texts, the others an inverted index.
Neighbours vote with the cube of their similarity, which lets a near copy outvote distant ones, and the share of toxic
votes is turned into a probability by what the same vote says about the examples themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm import wordscan
from intentlake.llm.labelled import fold_of, labelled_texts
from intentlake.sources.tables import load

#: Labelled documents in the index; it is built in one task and sent to all.
INDEX_ROWS = 8000
NEIGHBOURS = 15
STEM_BYTES = 4
#: Weight of a term that is no more common among toxic examples than elsewhere; others add the square of their log-lift.
PLAIN_WEIGHT = 0.1
#: Examples of the average mix that are added to every term's count, so that a few examples do not make a high lift.
PRIOR_EXAMPLES = 10
VOTE_POWER = 3
#: Terms held by at least this share of the examples are kept as whole rows of a matrix.
COMMON_SHARE = 0.1
TEXTS_AT_ONCE = 32
VOTE_BINS = 10
HELD_OUT_FOLDS = 3
TOXIC_FROM = 0.7


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of all words and of the beginnings of longer words, with the row of each, for runs of rows."""
    for _, _, data, bounds in wordscan.text_chunks(texts):
        words = wordscan.find_words(data, bounds, wordscan.NON_ALPHANUMERIC)
        total = wordscan.prefix_hash(words.data)
        longer = words.end - words.start > STEM_BYTES
        start = words.start[longer]
        stems = wordscan.mix(wordscan.slice_hash(total, start, start + STEM_BYTES) + np.uint64(1))
        yield (np.concatenate((wordscan.slice_hash(total, words.start, words.end), stems)),
               np.concatenate((words.row, words.row[longer])), words.rows)


def _counted(term: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs in order, and how often each occurs."""
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(row) > 0) | (term[1:] != term[:-1])))[:len(row)])
    return row[first], term[first], np.diff(np.concatenate((first, [len(row)])))


class ExampleIndex:
    """Labelled TF-IDF vectors, searched by cosine."""

    def __init__(self, names: list, labels: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray):
        self.names, self.labels = np.array(names), labels
        self.vocabulary, ids = np.unique(term, return_inverse=True)
        total, size = len(labels), len(self.vocabulary)
        held, toxic = np.bincount(ids, minlength=size).astype(float), np.bincount(ids, labels[row], size)
        prior = PRIOR_EXAMPLES * (labels.sum() + 1) / (total + 2)
        lift = np.log((toxic + prior) / (held + PRIOR_EXAMPLES) * PRIOR_EXAMPLES / prior)
        self.value = np.log((1 + total) / held) * (PLAIN_WEIGHT + np.maximum(lift, 0) ** 2)
        row, ids, weight = self.vectors(row, term, count)
        common = held >= max(COMMON_SHARE * total, 1)
        self.line = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), total), dtype=np.float32)
        often = common[ids]
        self.matrix[self.line[ids[often]], row[often]] = weight[often]
        order = np.lexsort((row[~often], ids[~often]))
        self.example, self.weight = row[~often][order].astype(np.int32), weight[~often][order].astype(np.float32)
        self.bounds = np.searchsorted(ids[~often][order], np.arange(size + 1))
        self._calibrate(row, ids, weight)

    def knows(self, term: np.ndarray) -> np.ndarray:
        """Which of the hashes are terms of the index."""
        if len(self.vocabulary) == 0:
            return np.zeros(len(term), dtype=bool)
        return self.vocabulary[np.minimum(np.searchsorted(self.vocabulary, term), len(self.vocabulary) - 1)] == term

    def vectors(self, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unit vectors over the index's terms: row, term number and weight of every entry."""
        known = self.knows(term)
        row, ids, count = row[known], np.searchsorted(self.vocabulary, term[known]), count[known]
        weight = (1 + np.log(count)) * self.value[ids]
        length = np.sqrt(np.bincount(row, weight ** 2, int(row.max()) + 1 if len(row) else 0))
        return row, ids, weight / length[row]

    def _similar(self, row: np.ndarray, ids: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
        """The cosine of every text with every example."""
        line, total = self.line[ids], len(self.labels)
        often = line >= 0
        query = np.zeros((rows, len(self.matrix)), dtype=np.float32)
        query[row[often], line[often]] = weight[often]
        row, ids, weight = row[~often], ids[~often], weight[~often]
        sizes = self.bounds[ids + 1] - self.bounds[ids]
        place = np.repeat(self.bounds[ids + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        rest = np.bincount(np.repeat(row * total, sizes) + self.example[place],
                           np.repeat(weight, sizes) * self.weight[place], rows * total)
        return np.round(query @ self.matrix + rest.reshape(rows, total), 6)

    def nearest(self, row: np.ndarray, ids: np.ndarray, weight: np.ndarray, rows: int,
                themselves: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the most similar examples, best first (ties: first in the index), and their cosines.

        ``row`` is sorted. With ``themselves``, the texts are the examples, and none is its own neighbour.
        """
        for first in range(0, rows, TEXTS_AT_ONCE):
            size = min(TEXTS_AT_ONCE, rows - first)
            part = slice(*np.searchsorted(row, (first, first + size)))
            for number, found in enumerate(self._similar(row[part] - first, ids[part], weight[part], size), first):
                if themselves:
                    found[number] = 0
                least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) > NEIGHBOURS else 0
                best = np.flatnonzero((found >= least) & (found > 0))
                best = best[np.argsort(-found[best], kind="stable")][:NEIGHBOURS]
                yield best, found[best]

    def _bin(self, best: np.ndarray, similar: np.ndarray) -> int:
        """0 without neighbours, else 1 plus the tenth that the toxic share of the votes falls in."""
        if len(best) == 0:
            return 0
        votes = similar ** VOTE_POWER
        return 1 + int(VOTE_BINS * (votes @ self.labels[best]) / votes.sum() + 1e-9)

    def _calibrate(self, row: np.ndarray, ids: np.ndarray, weight: np.ndarray) -> None:
        """How often examples are toxic, by the vote of their own neighbours; never falling with the vote."""
        found = self.nearest(row, ids, weight, len(self.labels), themselves=True)
        bins = np.array([self._bin(*one) for one in found], dtype=np.int64)
        base = self.labels.mean() if len(self.labels) else 0.5
        seen = np.bincount(bins, minlength=VOTE_BINS + 2)
        rates = (np.bincount(bins, self.labels, VOTE_BINS + 2) + base) / (seen + 1)
        self.rates = np.concatenate((rates[:1], np.maximum.accumulate(np.where(seen > 0, rates, 0)[1:])))

    def scores(self, row: np.ndarray, ids: np.ndarray, weight: np.ndarray, rows: int) -> Iterator[tuple[float, list]]:
        """For each text, the probability that it is toxic, and the names of its nearest examples."""
        for best, similar in self.nearest(row, ids, weight, rows):
            yield float(self.rates[self._bin(best, similar)]), self.names[best].tolist()

    def score(self, ids: np.ndarray, weight: np.ndarray) -> tuple[float, list]:
        """The same for one text."""
        return next(self.scores(np.zeros(len(ids), dtype=np.int64), ids, weight, 1))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, counts = [], []
        for term, row, rows in terms(batch["text"]):
            row, term, count = _counted(term, row)
            bounds = np.searchsorted(row, np.arange(rows + 1))
            for start, end in zip(bounds[:-1], bounds[1:]):
                found.append(term[start:end].tobytes())
                counts.append(count[start:end].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"],
                                          "terms": pa.array(found, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _index_group(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["terms"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table["counts"]])
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    index = ExampleIndex(table["id"].to_pylist(), np.array(table["label"].to_pylist()), row, np.concatenate(found), counts)
    return pa.table({"index": pa.array([pickle.dumps(index)], pa.binary())})


def build_index(examples: DataFrame) -> ExampleIndex:
    """Index the rows of ``examples`` (``id``, ``label`` 0 or 1, ``text``), which must be few enough for one task."""
    kind = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInArrow(_examples, f"id {kind}, label int, terms binary, counts binary")
    built = rows.groupBy(F.lit("all")).applyInArrow(_index_group, "index binary").first()
    if built is None:
        none = np.zeros(0, dtype=np.int64)
        return ExampleIndex([], none, none, none.astype(np.uint64), none)
    return pickle.loads(built["index"])


def _score(shipped) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for batch in batches:
            scores, evidence = [], []
            for term, row, rows in terms(batch["text"]):
                used = index.knows(term)
                for value, names in index.scores(*index.vectors(*_counted(term[used], row[used])), rows):
                    scores.append(value)
                    evidence.append(names)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(batch["id"].type))],
                ["id", "score", "evidence"])
    return score


def score_toxicity(documents: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability, from 0 to 1, that each document is toxic, and the examples that say so.

    One row per document row: ``doc_id``, ``score`` and ``evidence`` (ids of the nearest examples, best first). A
    text that holds no term of the index, so also a null or empty one, gets the rate of toxic examples among such
    texts and no evidence. Only the text is looked at.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shipped = documents.sparkSession.sparkContext.broadcast(index)
    return rows.mapInArrow(_score(shipped), f"id {kind}, score double, evidence array<{kind}>") \
        .withColumnRenamed("id", doc_id)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it was held out from the labelled examples."""
    documents = load(spark, base_dir, "documents")
    labels = load(spark, base_dir, "labels").filter(fold_of("doc_id", HELD_OUT_FOLDS) != 1)
    scored = score_toxicity(documents, build_index(labelled_texts(documents, labels, "toxic", INDEX_ROWS)))
    return scored.select("doc_id", (fold_of("doc_id", HELD_OUT_FOLDS) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
