"""Deletion of line runs that occurred before, within a document or across documents.

The corpus is one long sequence of lines. As in a suffix array built by prefix doubling, every suffix carries names
for its first 1, 2, 4, ... lines; a name is made of the two names of half its length, so that suffixes with equal
names share that prefix. A run of any length is named by the two (overlapping) powers of two that cover it, and runs
with equal names form one interval of common prefixes. All of an interval but its first run in the corpus are later
copies. Lines that occur once split the sequence, which leaves little to name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intentlake.llm.store import written
from intentlake.sources.tables import load

#: A repeated run is deleted if it has at least this many words.
LEAST_WORDS = 50
#: Words are runs of characters other than white space; in scripts written without spaces, two characters count as one.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_UNSPACED}]{{1,2}}+|[^\p{{IsWhite_Space}}{_UNSPACED}]++"


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.col(text))


def _repeated_lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that occur more than once, in unbroken runs with enough words to matter."""
    lines = documents.select(
        _key(doc_id, text).alias("doc"), F.col(doc_id).alias("id"),
        F.posexplode(F.split(F.col(text), "\n")).alias("at", "line")).select(
        "doc", "id", "at", F.xxhash64("line").alias("name"),
        F.regexp_count("line", F.lit(_WORD)).cast("long").alias("words"))
    often = lines.groupBy("name").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("name")
    kept = lines.join(often, "name").dropDuplicates(["doc", "at"])
    inside = Window.partitionBy("doc").orderBy("at")
    runs = kept.withColumn("run", F.col("at") - F.row_number().over(inside))
    whole = Window.partitionBy("doc", "run")
    return runs.withColumn("total", F.sum("words").over(whole)).filter(F.col("total") >= LEAST_WORDS)


def _shortest_runs(lines: DataFrame) -> DataFrame:
    """For every line, the shortest run with enough words that starts there, and the one that ends there.

    Any repeated run with enough words is the union of such runs, and each of them is repeated with it.
    """
    order = Window.partitionBy("doc", "run").orderBy("at")
    summed = lines.withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("before", F.col("upto") - F.col("words"))
    run = Window.partitionBy("doc", "run")
    later = run.orderBy("before").rangeBetween(LEAST_WORDS, Window.unboundedFollowing)
    earlier = run.orderBy("upto").rangeBetween(Window.unboundedPreceding, -LEAST_WORDS)
    first, last = F.min("at").over(run), F.max("at").over(run)
    ends = F.coalesce(F.min("at").over(later) - 1, F.when(F.col("total") - F.col("before") >= LEAST_WORDS, last))
    starts = F.when(F.col("upto") >= LEAST_WORDS, F.coalesce(F.max("at").over(earlier) + 1, first))
    spans = summed.select("doc", "id", F.col("at").alias("here"), ends.alias("ends"), starts.alias("starts"))
    return spans.select("doc", "id", F.inline(F.array(
        F.struct(F.col("here").alias("start"), F.col("ends").alias("end")),
        F.struct(F.col("starts").alias("start"), F.col("here").alias("end"))))) \
        .filter("start is not null and end is not null").distinct()


def repeated_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Later copies of line runs: ``doc`` (a hash of id and text), first and last line."""
    lines = written(_repeated_lines(documents, doc_id, text), "repeated-lines")
    spans = written(_shortest_runs(lines), "line-runs")
    longest = spans.agg(F.max(F.col("end") - F.col("start") + 1)).first()[0] or 1
    run = Window.partitionBy("doc", "run").orderBy("at")
    names = lines.select("doc", "run", "at", F.col("name").alias("first_0"))
    levels = int(longest).bit_length()
    for level in range(1, levels):
        half = F.col(f"first_{level - 1}")
        names = names.withColumn(f"first_{level}", F.xxhash64(half, F.lead(half, 1 << (level - 1)).over(run)))
    # The name of the lines that end here is the name of the prefix that starts 2**level - 1 lines before.
    named = written(names.select(
        "doc", "at", F.array(*[F.col(f"first_{i}") for i in range(levels)]).alias("starting"),
        F.array(*[F.lag(f"first_{i}", (1 << i) - 1).over(run) for i in range(levels)]).alias("ending")), "line-names")
    level = F.floor(F.log2(F.col("end") - F.col("start") + 1)).cast("int")
    covered = spans.join(named.select("doc", F.col("at").alias("start"), "starting"), ["doc", "start"]) \
        .join(named.select("doc", F.col("at").alias("end"), "ending"), ["doc", "end"]) \
        .select("doc", "id", "start", "end", F.xxhash64(
            F.col("end") - F.col("start"), F.get("starting", level), F.get("ending", level)).alias("interval"))
    place = F.struct(F.col("id").isNotNull(), "id", "doc", "start")
    first = covered.groupBy("interval").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("times")) \
        .filter("times > 1")
    return covered.join(first, "interval").filter(
        (F.col("doc") != F.col("origin.doc")) | (F.col("start") != F.col("origin.start"))).select("doc", "start", "end")


def remove_repeated_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete every run of whole lines of ``LEAST_WORDS`` words or more that occurred before.

    Documents count in the order of their ids, those without an id first. All rows and columns stay; ``text`` loses the
    deleted lines, and ``deleted_lines`` tells how many. A document that only repeats others ends with an empty
    text. Rows that repeat both id and text are one document and stay alike. Null and empty texts stay as they
    are.
    """
    lost = repeated_runs(documents, doc_id, text).groupBy("doc").agg(F.array_distinct(F.flatten(
        F.collect_set(F.sequence("start", "end")))).alias("_lost")).withColumnRenamed("doc", "_doc")
    joined = documents.drop("deleted_lines").withColumn("_doc", _key(doc_id, text)).join(lost, "_doc", "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_lost", i))
    return joined.withColumn(text, F.when(F.col("_lost").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))) \
        .withColumn("deleted_lines", F.coalesce(F.size("_lost"), F.lit(0))).drop("_doc", "_lost")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs that earlier documents, or earlier lines, already had."""
    return remove_repeated_runs(load(spark, base_dir, "documents")).select("doc_id", "deleted_lines", "text")
