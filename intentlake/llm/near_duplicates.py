"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by prefix trees.

1. Every text becomes a set of hashed n-grams. Equal sets form a class, and only classes go on.
2. N-grams are dealt out by hash and counted. Those of a single class cannot match anything, and a class with too
   few shared n-grams left cannot reach the similarity at all, so most documents end here. N-grams that would fill
   a task on their own need no count: they are dealt out by set instead and stand last in the order of step 3.
3. N-grams are put into one global order, rare ones first. Two similar sets share at least one n-gram within
   their first few, so sets meet by those. All sets that share such an n-gram go to the group of the smallest of
   them, which holds the whole neighbourhood a few times instead of once for every n-gram.
4. Groups are cut into blocks, and every pair of blocks is joined by a prefix tree in a task of its own.

Texts never leave the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm import wordscan
from intentlake.llm.components import connected
from intentlake.llm.store import written
from intentlake.llm.trie_join import overlap_in_trie, spanning_links
from intentlake.sources.tables import load

NGRAM_WORDS = 5
SIMILAR_PERCENT = 75
#: N-grams that one task counts at a time, and n-grams in a block of a join.
BUCKET_GRAMS = 2_000_000
BLOCK_GRAMS = 100_000
#: One of so many sets shows which n-grams are too frequent for one task. All results are the same without it.
SETS_PER_SAMPLE = 1000
#: N-grams travel as 48-bit hashes.
_GRAM_BYTES = 6


def gram_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the sorted distinct n-grams of all rows, the row of each, and the set id of each row.

    A text of fewer than ``size`` words, but not none, is one n-gram. Equal sets have equal ids, and an empty
    set has id 0.
    """
    for _, _, data, bounds in wordscan.text_chunks(texts):
        words = wordscan.find_words(data, bounds)
        hashes = wordscan.word_hashes(words)
        grams = wordscan.gram_hashes(hashes, size)
        whole = words.row[:len(grams)] == words.row[size - 1:] if len(grams) else np.zeros(0, dtype=bool)
        grams, row = [grams[whole]], [words.row[:len(whole)][whole]]
        counts = np.bincount(words.row, minlength=words.rows)
        ends = np.cumsum(counts)
        for short in range(1, size):
            rows = np.flatnonzero(counts == short)
            if len(rows):
                at = (ends[rows] - short)[:, None] + np.arange(short)
                grams.append(wordscan.gram_hashes(hashes[at].T, short)[0])
                row.append(rows)
        grams, row = np.concatenate(grams) >> np.uint64(64 - 8 * _GRAM_BYTES), np.concatenate(row)
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        fresh = np.concatenate(([True], (np.diff(row) > 0) | (np.diff(grams) > 0)))[:len(row)]
        grams, row = grams[fresh], row[fresh]
        ids = np.zeros(words.rows, dtype=np.uint64)
        np.add.at(ids, row, wordscan.mix(wordscan.mix(grams + np.uint64(1))))
        yield grams, row, ids.view(np.int64)


def _measure(size: int, rate: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and id of each row's set, and the n-grams themselves of one set in ``rate``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, samples = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for grams, row, own in gram_sets(batch["text"], size):
                ids.append(own)
                counts.append(np.bincount(row, minlength=len(own)))
                ends = np.cumsum(counts[-1])
                samples += [_pack(grams[end - count:end]) if count and set_id % rate == 0 else None
                            for set_id, count, end in zip(own, counts[-1], ends)]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_shingles": pa.array(np.concatenate(counts)),
                "set_id": pa.array(np.concatenate(ids)), "sample": pa.array(samples, pa.binary())})
    return measure


def _pack(grams: np.ndarray) -> bytes:
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_GRAM_BYTES]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _GRAM_BYTES, 8), dtype=np.uint8)
    wide[:, :_GRAM_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _GRAM_BYTES)
    return wide.view("<u8").reshape(-1)


def _sampled_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["sample"].to_pylist():
            yield pa.RecordBatch.from_pydict({"gram": pa.array(_unpack(packed).view(np.int64))})


def frequent_grams(measured: DataFrame, rate: int, least: int) -> np.ndarray:
    """N-grams that ``least`` different sets or more hold, by the sample: no more than there are buckets of that size."""
    sets = measured.filter("sample is not null").dropDuplicates(["set_id"])
    held = sets.select("sample").mapInArrow(_sampled_grams, "gram long").groupBy("gram").count()
    rows = held.filter(F.col("count") * rate >= least).select("gram").collect()
    return np.array(sorted(r["gram"] for r in rows), dtype=np.uint64)


def _deal(size: int, buckets: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]],
                                                                     Iterator[pa.RecordBatch]]:
    """Send the n-grams of each run of texts to buckets by hash, each with the place of its set in ``sets``.

    Frequent ones go to as many further buckets by set.
    """
    targets = buckets * 2 if len(frequent) else buckets

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, row, ids in gram_sets(batch["text"], size):
                sets, first = np.unique(ids, return_index=True)
                once = np.isin(row, first)
                place = np.searchsorted(sets, ids)[row[once]].astype(np.uint32 if len(sets) > 65535 else np.uint16)
                grams = grams[once]
                bucket = (grams % np.uint64(buckets)).astype(np.int32)
                if len(frequent):
                    often = np.isin(grams, frequent)
                    bucket[often] = buckets + sets[place[often]] % buckets
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(targets + 1))
                filled = [b for b in range(targets) if bounds[b] < bounds[b + 1]]
                own = [order[bounds[b]:bounds[b + 1]] for b in filled]
                used = [np.unique(place[o]) for o in own]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(filled, pa.int32()), "grams": pa.array([_pack(grams[o]) for o in own], pa.binary()),
                    "place": pa.array([np.searchsorted(u, place[o]).astype(place.dtype).tobytes()
                                       for u, o in zip(used, own)], pa.binary()),
                    "sets": pa.array([sets[u].tobytes() for u in used], pa.binary())})
    return deal


def _shared(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Within a bucket, the n-grams that several sets hold, dealt out by set and with their number of sets.

    Buckets from ``parts`` on hold frequent n-grams, which count as held by the largest number.
    """
    def shared(table: pa.Table) -> pa.Table:
        grams, sets = [], []
        for packed, place, ids in zip(*[table[c].to_pylist() for c in ("grams", "place", "sets")]):
            grams.append(_unpack(packed))
            wide = len(place) // len(grams[-1])
            sets.append(np.frombuffer(ids, np.int64)[np.frombuffer(place, np.uint16 if wide == 2 else np.uint32)])
        grams, sets = np.concatenate(grams), np.concatenate(sets)
        order = np.lexsort((sets, grams))
        grams, sets = grams[order], sets[order]
        fresh = np.concatenate(([True], (np.diff(grams) > 0) | (np.diff(sets) != 0)))
        grams, sets = grams[fresh], sets[fresh]
        starts = np.flatnonzero(np.concatenate(([True], np.diff(grams) > 0)))
        counts = np.diff(np.concatenate((starts, [len(grams)])))
        held = np.repeat(counts, counts) if table["bucket"][0].as_py() < parts else np.full(len(grams), 65535)
        many = held > 1
        grams, sets, held = grams[many], sets[many], np.minimum(held[many], 65535).astype(np.uint16)
        part = sets % parts
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        filled = [p for p in range(parts) if bounds[p] < bounds[p + 1]]
        own = [order[bounds[p]:bounds[p + 1]] for p in filled]
        return pa.table({"part": pa.array(filled, pa.int32()),
                         "grams": pa.array([_pack(grams[o]) for o in own], pa.binary()),
                         "sets": pa.array([sets[o].tobytes() for o in own], pa.binary()),
                         "held": pa.array([held[o].tobytes() for o in own], pa.binary())})
    return shared


def _candidates(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Put the shared n-grams of each set in order and keep the sets that have enough of them."""
    def candidates(packed: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(packed) and len(classes):
            grams = np.concatenate([_unpack(x) for x in packed["grams"]])
            sets = np.concatenate([np.frombuffer(x, np.int64) for x in packed["sets"]])
            held = np.concatenate([np.frombuffer(x, np.uint16) for x in packed["held"]])
            order = np.lexsort((grams, held, sets))
            grams, sets = grams[order].view(np.int64), sets[order]
            starts = np.flatnonzero(np.concatenate(([True], np.diff(sets) != 0)))
            ends = np.concatenate((starts[1:], [len(sets)]))
            size_of = dict(zip(classes["set_id"], classes["n_shingles"]))
            for start, end in zip(starts, ends):
                size = size_of[sets[start]]
                spare = (end - start) - -(-percent * size // 100)
                if spare >= 0:
                    own = grams[start:end]
                    out.append((sets[start], size, own.tobytes(), own[:spare + 1]))
        return pd.DataFrame(out, columns=["set_id", "n_shingles", "grams", "lead_grams"])
    return candidates


def _join_blocks(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def join(pair: pd.DataFrame) -> pd.DataFrame:
        sides = [pair[pair["block"] == b] for b in sorted(pair["block"].unique())]
        if len(sides) == 1 and pair["left"].iloc[0] != pair["right"].iloc[0]:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        base, probe = sides[0], sides[-1]
        # Common n-grams first, so that near copies share long paths of the tree.
        ordered = [[np.frombuffer(g, np.int64)[::-1] for g in side["grams"]] for side in (base, probe)]
        similar = overlap_in_trie(ordered[0], base["n_shingles"].to_numpy(), ordered[1],
                                  probe["n_shingles"].to_numpy(), percent)
        links = np.array(spanning_links(similar), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": base["set_id"].to_numpy()[links[:, 0]], "b": probe["set_id"].to_numpy()[links[:, 1]]})
    return join


def link_sets(texts: DataFrame, classes: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Links between different sets that connect all sets with the asked similarity."""
    total = classes.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    buckets = -(-total // BUCKET_GRAMS) or 1
    dealt = texts.select("text").mapInArrow(_deal(size, buckets, frequent), "bucket int, grams binary, place binary, sets binary")
    shared = dealt.groupBy("bucket").applyInArrow(_shared(buckets), "part int, grams binary, sets binary, held binary")
    known = classes.select(F.pmod("set_id", F.lit(buckets)).cast("int").alias("part"), "set_id", "n_shingles")
    sets = written(shared.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(
        _candidates(percent), "set_id long, n_shingles long, grams binary, lead_grams array<long>"), "ngram-sets")

    postings = sets.select("set_id", F.explode("lead_grams").alias("gram"))
    leaders = postings.groupBy("gram").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("held")) \
        .filter("held > 1").select("gram", "leader")
    groups = written(postings.join(leaders, "gram").select("leader", "set_id").distinct(), "ngram-groups")
    member = groups.join(sets.select("set_id", "n_shingles", "grams"), "set_id")
    blocks = groups.join(sets.select("set_id", F.length("grams").alias("bytes")), "set_id").groupBy("leader").agg(
        F.ceil(F.sum("bytes") / (8 * BLOCK_GRAMS)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size")) \
        .filter("size > 1")
    placed = member.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    pairs = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "leader", "set_id", "n_shingles", "grams", "block", F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"))
    return pairs.groupBy("leader", "left", "right").applyInPandas(_join_blocks(percent), "a long, b long")


def find_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         size: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, with A-Z lower-cased. One row per document row: ``doc_id``,
    ``n_shingles`` (set size) and ``component_id``, the smallest id reachable by links, its own included. Null and
    empty texts have an empty set and stand alone; so do texts without words. Repeated rows are copies of each
    other. A row without an id can join a group but never names it. Other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = written(texts.mapInArrow(_measure(size, SETS_PER_SAMPLE),
                                        f"id {kind}, n_shingles long, set_id long, sample binary"), "document-sets")
    frequent = frequent_grams(measured, SETS_PER_SAMPLE, BUCKET_GRAMS)
    classes = written(measured.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies")),
        "set-classes")
    reached = connected(link_sets(texts, classes, frequent, size, percent))
    grouped = classes.join(reached.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("set_id", "component_id")
    return measured.join(named, "set_id", "left").select(
        F.col("id").alias(doc_id), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by sets of five-word shingles and a similarity of 0.75."""
    return find_near_duplicates(load(spark, base_dir, "documents"))
