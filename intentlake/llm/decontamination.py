"""Benchmark decontamination: which documents hold passages of test items, and where.

Each task indexes its share of the documents (a shard of a few hundred thousand words) in an FM-index and
searches every test phrase in it. Words that no test item uses cannot be part of a match, so the index holds only
the stretches of test words that are long enough for the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm import wordscan
from intentlake.llm.fm_index import FMIndex
from intentlake.sources.tables import load

WINDOW_WORDS = 13
#: Characters of test items that tasks hold at once; larger benchmarks are searched block by block.
BLOCK_CHARS = 32_000_000


@dataclass
class Phrases:
    """Distinct word windows of a block of test items, as ids into a sorted array of word hashes."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    window_of: np.ndarray
    items: list[str]


def build_phrases(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> Phrases:
    """Windows of ``window`` consecutive words of each item; a shorter item is one window, an empty one none."""
    hashes, starts, lengths, owners = [np.zeros(0, np.uint64)], [], [], []
    filled = 0
    for first, _, data, bounds in wordscan.text_chunks(pa.array([t for _, t in items], pa.large_string())):
        words = wordscan.find_words(data, bounds, wordscan.NON_ALPHANUMERIC)
        hashes.append(wordscan.word_hashes(words))
        for row, size in enumerate(np.bincount(words.row, minlength=words.rows)):
            for start in range(filled, filled + max(size - window, 0) + 1) if size else ():
                starts.append(start)
                lengths.append(min(size, window))
                owners.append(first + row)
            filled += size
    vocabulary, ids = np.unique(np.concatenate(hashes), return_inverse=True)
    padded = np.zeros((len(starts), window), dtype=np.int64)
    for i, (start, length) in enumerate(zip(starts, lengths)):
        padded[i, window - length:] = ids[start:start + length] + 2
    distinct, window_of = np.unique(padded, axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), np.array(owners, dtype=np.int64),
                   window_of.reshape(-1), [name for name, _ in items])


def _stretches(known: np.ndarray, row: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of words in unbroken stretches, within one row, of at least ``shortest`` known words."""
    at = np.flatnonzero(known)
    if len(at) == 0:
        return at
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0)) + 1
    sizes = np.diff(np.concatenate(([0], cut, [len(at)])))
    return at[np.repeat(sizes >= shortest, sizes)]


def find_hits(words: wordscan.Words, phrases: Phrases) -> tuple[np.ndarray, list[set[str]]]:
    """Mark the words inside any occurrence of a phrase, and name the items found in each row."""
    hit = np.zeros(len(words.start), dtype=bool)
    found: list[set[str]] = [set() for _ in range(words.rows)]
    if len(phrases.words) == 0 or len(hit) == 0:
        return hit, found
    hashes = wordscan.word_hashes(words)
    ids = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    at = _stretches(phrases.vocabulary[ids] == hashes, words.row, int(phrases.lengths.min()))
    if len(at) == 0:
        return hit, found
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.row[at]) > 0)) + 1
    index = FMIndex(np.insert(ids[at] + 2, breaks, 1))
    origin = np.insert(at, breaks, -1)
    window, low, high = index.search(phrases.words, phrases.lengths)
    counts = high - low
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    start, window = origin[index.locate(rows)], np.repeat(window, counts)
    change = np.zeros(len(hit) + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[window], -1)
    hit = np.cumsum(change[:-1]) > 0
    by_window = np.argsort(phrases.window_of, kind="stable")
    bounds = np.searchsorted(phrases.window_of[by_window], np.arange(len(phrases.words) + 1))
    for row, one in np.unique(np.stack((words.row[start], window)), axis=1).T:
        found[row].update(phrases.items[i] for i in phrases.item_of[by_window[bounds[one]:bounds[one + 1]]])
    return hit, found


def _spans(hit: np.ndarray) -> list[int]:
    """Start and end of every run of marked words, flattened."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()


def _scan(phrases, first: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One search of all documents for one block of phrases, added to what earlier blocks found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items, sizes = [], [], []
            for start, end, data, bounds in wordscan.text_chunks(batch["text"]):
                words = wordscan.find_words(data, bounds, wordscan.NON_ALPHANUMERIC)
                hit, found = find_hits(words, phrases.value)
                edges = np.searchsorted(words.row, np.arange(words.rows + 1))
                for row in range(words.rows):
                    own = hit[edges[row]:edges[row + 1]]
                    if not first:
                        for a, b in zip(*[iter(batch["spans"][start + row].as_py())] * 2):
                            own[a:b] = True
                        found[row].update(batch["items"][start + row].as_py())
                    spans.append(_spans(own) if own.any() else [])
                    items.append(sorted(found[row]))
                    sizes.append(len(own))
            keep = {"id": batch["id"]} | ({} if last else {"text": batch["text"]})
            yield pa.RecordBatch.from_pydict(keep | {
                "n_words": pa.array(sizes, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string()))})

    return scan


def find_contamination(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where test items occur in documents, one row per document row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Columns: ``doc_id``;
    ``n_words``; ``spans``, the merged word ranges inside occurrences (start, end, start, end, ...); ``items``,
    the sorted ids, as text, of the items found. Null and empty texts have no words and no hits; repeated rows
    each get their own result; other columns of the inputs are ignored; an empty input gives no rows, an empty
    benchmark no hits.
    """
    tests = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                         F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    size = tests.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    result = "n_words bigint, spans array<int>, items array<string>"
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = documents.sparkSession.sparkContext.broadcast(build_phrases([(r.id, r.text) for r in rows]))
        last = block == blocks - 1
        found = found.mapInArrow(_scan(phrases, block == 0, last),
                                 f"id {kind}, {'' if last else 'text string, '}{result}")
    return found.withColumnRenamed("id", doc_id)


def count_hits(found: DataFrame) -> DataFrame:
    """Add hit words and the verdict: contaminated when hit words are at least a twentieth of all words."""
    edges = F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("bigint"))
    hits = F.aggregate(edges, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.withColumn("n_hit", hits).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark: hit words, items (with a digest of their ids), verdict."""
    found = count_hits(find_contamination(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "spans")
