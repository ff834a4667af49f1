"""SentencePiece encoding and decoding: the best-scoring split of each word into pieces.

The frequent words of a corpus are split in Spark as a relation: all substrings of bounded length are joined to the
piece table, the matches of a word are the edges of its lattice, and a fold over the positions keeps the best path to
each. The result is a dictionary of bounded size. Tasks encode documents with it and split the words it lacks by the
same rule on the spot, so that neither texts nor rare words are shuffled.

Encoding loses nothing: decoding gives back every text as it was.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from intentlake.llm.store import written
from intentlake.sources.tables import load

#: Words that are split ahead and sent to all tasks; the most frequent ones of the corpus.
DICTIONARY_WORDS = 200_000
DICTIONARY_WORD_CHARS = 40
MODEL_FILE = "piece_bpe_32k.model"
#: Documents whose tokens a task holds before it hands them on.
RESULT_ROWS = 500
_SPACE = "▁"
#: What is encoded on its own: a word with the spaces before it, spaces at the end, or a single control character.
_UNIT = re.compile(r"[\t\n\r]| *[^ \t\n\r]+| +")
_EDGE = "array<struct<score:double,back:int,ids:array<int>>>"


@dataclass
class PieceTable:
    """Pieces with their ids and scores (log-probabilities), and the ids that stand for single bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes: list[int]
    texts: list[bytes]

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        self.beginnings = {p[:i] for p in self.pieces for i in range(1, len(p))}
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - 10.0


def read_pieces(path: str) -> PieceTable:
    """Read a model file with byte fallback.

    Models made by pair merging score a piece by the order of its merge; that order n becomes the log-probability
    -log(n + 2), as if pieces followed Zipf's law.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    merged = model.trainer_spec.model_type == 2
    pieces, single, texts = {}, [0] * 256, []
    for number, piece in enumerate(model.pieces):
        text = piece.piece.replace(_SPACE, " ")
        if piece.type == piece.BYTE:
            single[int(text[3:5], 16)] = number
            texts.append(bytes([int(text[3:5], 16)]))
            continue
        texts.append(text.encode() if piece.type in (piece.NORMAL, piece.USER_DEFINED) else b"")
        # A piece that goes on after a word's end cannot match within a word.
        if texts[-1] and " " not in text.lstrip(" "):
            pieces[text] = number, -math.log(max(-piece.score, 0) + 2) if merged else piece.score
    if 0 in single:
        raise ValueError(f"{path} has no pieces for single bytes")
    return PieceTable(pieces, single, texts)


def split_unit(unit: str, table: PieceTable) -> tuple[int, ...]:
    """Ids of the best path through one word's lattice; of equal paths, the one with the longer last piece.

    A character that no piece covers is written as its bytes.
    """
    size, pieces, beginnings = len(unit), table.pieces, table.beginnings
    score: list[float | None] = [0.0] + [None] * size
    back, ids = [0] * (size + 1), [0] * (size + 1)
    written_out = False
    for start in range(size):
        so_far = score[start]
        for end in range(start + 1, size + 1):
            piece = unit[start:end]
            found = pieces.get(piece)
            if found is not None:
                reached = so_far + found[1]
                if score[end] is None or reached > score[end]:
                    score[end], back[end], ids[end] = reached, start, found[0]
            elif end == start + 1:
                reached = so_far + table.unknown
                if score[end] is None or reached > score[end]:
                    score[end], back[end], ids[end] = reached, start, [table.bytes[b] for b in piece.encode()]
                    written_out = True
            if piece not in beginnings:
                break
    path, at = [], size
    while at:
        path.append(ids[at])
        at = back[at]
    path.reverse()
    if written_out:
        return tuple(i for part in path for i in (part if isinstance(part, list) else (part,)))
    return tuple(path)


def join_pieces(ids: list[int], texts: list[bytes]) -> str:
    """The text that ids stand for, without the space that was put before it."""
    return b"".join([texts[i] for i in ids])[1:].decode()


def _best_path(length: Column, edges: Column) -> Column:
    """Fold over the positions of a word, with the best path to each position so far as state."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("back"), F.array().alias("ids"))).cast(_EDGE)

    def extend(best: Column, end: Column) -> Column:
        arriving = F.transform(F.filter(edges, lambda e: e["end"] == end), lambda e: F.struct(
            (F.get(best, e["start"])["score"] + e["score"]).alias("score"), (-e["start"]).alias("back"),
            F.concat(F.get(best, e["start"])["ids"], F.array(e["id"])).alias("ids")))
        return F.concat(best, F.array(F.array_max(arriving)).cast(_EDGE))

    return F.aggregate(F.sequence(F.lit(1), length), start, extend, lambda best: F.get(best, length)["ids"])


def frequent_words(texts: DataFrame, text: str, most: int) -> DataFrame:
    """Up to ``most`` of the most frequent words, counted over all texts; words as rare as the first left out are too."""
    words = texts.select(F.explode(F.split(text, " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    counted = written(words.filter((F.col("times") > 1) & (F.length("word").between(1, DICTIONARY_WORD_CHARS))
                                   & ~F.col("word").rlike(r"[\t\n\r]")), "word-counts")
    # Words are taken from the most frequent down, in steps of a fifth or so of the count: some hundred steps at most.
    steps = counted.groupBy(F.floor(F.log2("times") * 4).alias("step")).agg(
        F.count(F.lit(1)).alias("words"), F.min("times").alias("least")).orderBy(F.desc("step")).collect()
    least, total = None, 0
    for step in steps:
        total += step.words
        if total <= most:
            least = step.least
    return counted.filter(F.col("times") >= least if least else F.lit(False)).select("word")


def split_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``word`` and ``ids`` for words (each taken with a space before it) that pieces cover; others are left out."""
    spark = words.sparkSession
    pieces = spark.createDataFrame([(p, i, s) for p, (i, s) in table.pieces.items()], "piece string, id int, score double")
    unit = words.select("word", F.concat(F.lit(" "), "word").alias("unit"))
    starts = unit.select("*", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("start"))
    spans = starts.select("word", "start", F.length("unit").alias("length"), F.explode(F.sequence(
        F.col("start") + 1, F.least(F.length("unit"), F.col("start") + table.longest))).alias("end"), "unit")
    edges = spans.withColumn("piece", F.substring(F.col("unit"), F.col("start") + 1, F.col("end") - F.col("start"))) \
        .join(F.broadcast(pieces), "piece")
    lattices = edges.groupBy("word").agg(F.first("length").alias("length"), F.collect_list(
        F.struct("start", "end", "id", "score")).alias("edges"))
    return lattices.select("word", _best_path(F.col("length"), F.col("edges")).alias("ids")).filter("ids is not null")


def _encode(shipped) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = shipped.value
        known = dict(words)
        for batch in (b.slice(i, RESULT_ROWS) for b in batches for i in range(0, max(b.num_rows, 1), RESULT_ROWS)):
            values, ends, restored = [np.zeros(0, np.int32)], [0], []
            for text in batch["text"].to_pylist():
                ids: list[int] = []
                text = text or ""
                for unit in _UNIT.findall(" " + text):
                    found = known.get(unit)
                    if found is None:
                        found = split_unit(unit, table)
                        if len(unit) <= DICTIONARY_WORD_CHARS:
                            if len(known) > 2 * DICTIONARY_WORDS:
                                known = dict(words)
                            known[unit] = found
                    ids += found
                restored.append(join_pieces(ids, table.texts) == text)
                values.append(np.array(ids, dtype=np.int32))
                ends.append(ends[-1] + len(ids))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays([batch["id"], tokens, pa.array(restored, pa.bool_())], ["id", "token_ids", "restored"])
    return encode


def encode_texts(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` and ``restored``: whether the ids decode to the very text. One row per document row.

    A null or empty text has the one token of the space that precedes every text. Other columns are left out.
    """
    table = read_pieces(model_path)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    words = split_words(frequent_words(rows, "text", DICTIONARY_WORDS), table).collect()
    shipped = documents.sparkSession.sparkContext.broadcast((table, {f" {r.word}": tuple(r.ids) for r in words}))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encode(shipped), f"id {kind}, token_ids array<int>, restored boolean") \
        .withColumnRenamed("id", doc_id)


def decode_texts(encoded: DataFrame, model_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null ids give null. The first space is taken off."""
    shipped = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_path).texts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = shipped.value
        for batch in batches:
            found = [None if ids is None else join_pieces(ids, texts) for ids in batch[token_ids].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.drop("decoded").schema.add("decoded", "string"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to the very text."""
    return encode_texts(load(spark, base_dir, "documents"), default_model()).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")
