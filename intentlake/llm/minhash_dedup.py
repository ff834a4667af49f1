"""Near-duplicate documents by MinHash signatures: a multi-index Hamming join, confirmed on the full sets.

1. Every text becomes a set of hashed word shingles, and the set a signature of 50 symbols of 16 bits. Two sets agree in
   a symbol about as often as they share a shingle. Equal sets form a class, and only classes go on.
2. Signatures are cut into 10 chunks of 5 symbols. Of two signatures that differ in 19 symbols or fewer, some chunk
   differs in one symbol at most, so all of them meet if every chunk is a key five times, each time without one of its
   symbols. Of pairs at the least similarity, two in a million differ by more than one symbol in every chunk.
3. Classes that share a key go to the group of the smallest of them. A group of near copies shares nearly all its keys,
   so it gathers once and not once for every key.
4. Groups are cut into blocks. Every two blocks meet in a task that compares the full sets and returns links that
   connect whatever is similar, not all similar pairs.

Texts never leave the tasks that read them; sets travel only for classes that share a key with another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm.components import connected
from intentlake.llm.near_duplicates import gram_sets
from intentlake.llm.store import written
from intentlake.llm.wordscan import mix
from intentlake.sources.tables import load

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
CHUNKS = 10
CHUNK_SYMBOLS = 5
#: Shingles in a block of a group.
BLOCK_SHINGLES = 1_000_000
#: Size of the bitmap that tells most unneeded sets before they are sent: 8 MB, however many documents there are.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15
#: An odd factor for the hash function of every symbol.
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of 16-bit symbols for each set; sets begin at ``starts`` and are never empty."""
    symbols = np.empty((len(starts), len(_FACTORS)), dtype=np.uint16)
    for place, factor in enumerate(_FACTORS if len(starts) else ()):
        hashed = ((shingles + factor) * factor >> np.uint64(32)).astype(np.uint32)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x85EBCA6B)
        lowest = np.minimum.reduceat(hashed, starts)
        symbols[:, place] = lowest * np.uint32(0x9E3779B1) >> np.uint32(16)
    return symbols


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of each signature (rows): two that differ in one symbol of a chunk at most share one of its keys."""
    chunks = symbols.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    keys = np.empty((len(symbols), CHUNKS, CHUNK_SYMBOLS), dtype=np.uint64)
    for left_out in range(CHUNK_SYMBOLS):
        packed = np.zeros(chunks.shape[:2], dtype=np.uint64)
        for symbol in np.delete(np.arange(CHUNK_SYMBOLS), left_out):
            packed = packed << np.uint64(16) | chunks[:, :, symbol]
        number = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out + 1)
        keys[:, :, left_out] = mix(mix(packed) + number[None, :] * np.uint64(0x9E3779B97F4A7C15))
    return keys.reshape(len(symbols), -1).view(np.int64)


def _measure(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for shingles, row, own in gram_sets(batch["text"], size):
                ids.append(own)
                counts.append(np.bincount(row, minlength=len(own)))
                filled = counts[-1] > 0
                symbols = iter(signatures(shingles, (np.cumsum(counts[-1]) - counts[-1])[filled]))
                marks += [next(symbols).tobytes() if full else None for full in filled]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_shingles": pa.array(np.concatenate(counts)),
                "set_id": pa.array(np.concatenate(ids)), "signature": pa.array(marks, pa.binary())})
    return measure


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(len(batch), -1)
        keys = chunk_keys(symbols)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(keys.reshape(-1)), "set_id": pa.array(np.repeat(batch["set_id"].to_numpy(), keys.shape[1]))})


def _marked(set_ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the place of every given id is set."""
    place = F.pmod("set_id", F.lit(FILTER_BITS))
    flags = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in set_ids.groupBy((place / _BITMAP_BITS).cast("int").alias("part")).agg(
            F.bitmap_construct_agg(place % _BITMAP_BITS).alias("bits")).toLocalIterator():
        flags[row.part * _BITMAP_BITS // 8:][:len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return flags


def _sets(size: int, marked) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of all texts whose set id is marked."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles, row, own in gram_sets(batch["text"], size):
                bounds = np.searchsorted(row, np.arange(len(own) + 1))
                place = own % FILTER_BITS
                sent = np.flatnonzero(marked.value[place >> 3] >> (place & 7) & 1)
                yield pa.RecordBatch.from_pydict({"set_id": pa.array(own[sent]), "shingles": pa.array(
                    [shingles[bounds[i]:bounds[i + 1]].tobytes() for i in sent], pa.binary())})
    return sets


def spanning_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity reaches ``percent``, directly or through others.

    If ``side`` holds two values, only sets of different sides are compared. A set that is connected already is not
    compared again with those that wait, so a group of near copies costs little more than one look at each.
    """
    sizes = np.array([len(s) for s in sets])
    across = len(np.unique(side)) > 1
    known, members = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    waiting, flat = np.arange(len(sets)), members
    marked = np.zeros(len(known), dtype=bool)
    links, reached = [], []
    while len(waiting) > 1 or (reached and len(waiting)):
        if reached:
            first = reached.pop()
        else:
            first = waiting[0]
            flat, waiting = flat[sizes[first]:], waiting[1:]
        own = members[bounds[first]:bounds[first + 1]]
        marked[own] = True
        both = np.add.reduceat(marked[flat], np.cumsum(sizes[waiting]) - sizes[waiting], dtype=np.int64)
        marked[own] = False
        similar = both * (100 + percent) >= percent * (sizes[first] + sizes[waiting])
        if across:
            similar &= side[waiting] != side[first]
        if similar.any():
            found = waiting[similar]
            links += [(int(first), int(other)) for other in found]
            reached += found.tolist()
            flat, waiting = flat[np.repeat(~similar, sizes[waiting])], waiting[~similar]
    return links


def _compare_blocks(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        block, ids = pair["block"].to_numpy(), pair["set_id"].to_numpy()
        if len(pair) < 2 or (pair["left"].iloc[0] != pair["right"].iloc[0] and (block == block[0]).all()):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        links = spanning_links([np.frombuffer(s, np.uint64) for s in pair["shingles"]], block, percent)
        links = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})
    return compare


def link_classes(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes that connect all whose sets are similar enough."""
    postings = classes.select("set_id", "signature").mapInArrow(_keys, "key long, set_id long")
    leaders = postings.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")) \
        .filter("leader < last").select("key", "leader")
    groups = written(postings.join(leaders, "key").select("leader", "set_id").distinct(), "signature-groups")
    wanted = written(groups.select("set_id").distinct(), "classes-to-compare")
    marked = texts.sparkSession.sparkContext.broadcast(_marked(wanted))
    sets = written(texts.select("text").mapInArrow(_sets(size, marked), "set_id long, shingles binary")
                   .join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.any_value("shingles").alias("shingles")),
                   "shingle-sets")
    blocks = groups.join(classes.select("set_id", "n_shingles"), "set_id").groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = groups.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    pairs = placed.select("leader", "set_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return pairs.join(sets, "set_id").select(
        "leader", "set_id", "shingles", "block", F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right")).groupBy("leader", "left", "right").applyInPandas(
        _compare_blocks(percent), "a long, b long")


def group_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                      percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, with A-Z lower-cased; a text of fewer words is one shingle. One row per
    document row: ``doc_id``, ``n_shingles`` (set size), ``component_id``, the smallest id reachable by links, its own
    included, and ``kept``, which is true for the document that names its group. Null and empty texts, and texts without
    words, have an empty set and stand alone. Repeated rows are copies of each other, and all rows with the naming id are
    kept. A row without an id can join a group but never names it; it is kept if nothing in its group has an id. Other
    columns are ignored. The signatures suit similarities of 80 percent and more; below that, pairs would be missed.
    """
    if percent < SIMILAR_PERCENT:
        raise ValueError(f"signatures find similarities of {SIMILAR_PERCENT} percent or more")
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = written(texts.mapInArrow(_measure(size), f"id {kind}, n_shingles long, set_id long, signature binary"),
                       "signatures")
    classes = written(measured.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature")), "signature-classes")
    reached = connected(link_classes(texts, classes, size, percent)).withColumnRenamed("node", "set_id")
    grouped = classes.select("set_id", "first_id").join(reached, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return measured.drop("signature").join(named, "set_id", "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document, by sets of four-word shingles and a similarity of 0.8."""
    return group_near_copies(load(spark, base_dir, "documents"))
