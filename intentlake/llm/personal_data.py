"""Personal data in texts: strict patterns, and boosted trees for what strict patterns miss.

E-mail addresses, IP addresses, card and phone numbers that pass their checks are always reported. Looser generators
propose more spans: numbers in any grouping, and addresses with the at sign written out. Boosted trees judge a proposed
span by its format and the words before it. They learn from the proposals that strict patterns confirm, but do not see
the marks that only strict patterns ask for (the plus with its country code, the at sign), so a number or address
without them is judged like one that has them. What is left unconfirmed may still be personal: how often a format is
confirmed is compared with how often confirmed formats are, as personal data leave their marks out at some rate. The
trained trees become one SQL expression, so all texts are read in a single pass without leaving Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.llm.store import written
from intentlake.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
#: Equivalent to the plain patterns, but written so that no text makes them backtrack over long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Six digits or more, with a few separators between them; it ends on a digit whatever follows.
NUMBER = r"[0-9+(](?:[ ()./-]{0,4}+[0-9]){5,}+"
SPELLED = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,64}+"
           r"(?:(?:\.| \. | ?\(dot\) ?| ?\[dot\] ?)[a-z0-9-]{1,64}+){1,8}+")
LEAST_PRECISION = 0.98
#: If less than this share of the spans that look like confirmed ones are confirmed, the look says nothing.
LEAST_CONFIRMED = 0.1
_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
_HINTS = r"(?i)(tel|phone|call|fax|mobile|mail|contact|card|visa|ip|host)\W*$"


def _located(text: Column, pattern: str) -> Column:
    """All matches with their place in code points and the characters before them."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, one: Column) -> Column:
        begin = state["at"] + F.length(one["gap"])
        end = begin + F.length(one["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), one["match"].alias("match"),
                        F.right(one["gap"], F.lit(16)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                                  lambda m, g: F.struct(m.alias("match"), g.alias("gap"))), start, add, lambda s: s["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _checked(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks, as (start, kind number, end)."""
    # A separator that is not between two digits ends a number; once those are gone, a number is one run of characters.
    numbers = F.regexp_replace(text, r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", "x")
    valid: list[tuple[Column, str, Callable[[Column], Column]]] = [
        (F.when(F.contains(text, F.lit("@")), text), EMAIL, lambda m: F.lit(True)),
        (F.when(text.rlike(r"[0-9]\.[0-9]"), text), IP,
         lambda m: F.forall(F.split(m, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))),
        (F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), numbers), r"[0-9\x20-]{2,}+",
         lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m))),
        (F.when(text.rlike(r"\+[0-9]"), text), PHONE, lambda m: F.length(_digits(m)).between(9, 15))]

    def spans(kind: int, source: Column, pattern: str, passes: Callable[[Column], Column]) -> Column:
        kept = F.filter(F.coalesce(_located(source, pattern), F.array().cast(_SPANS)), lambda s: passes(s["match"]))
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    return F.concat(*[spans(kind, *one) for kind, one in enumerate(valid)])


def _proposed(text: Column) -> Column:
    """Spans of the loose generators, with the features that the trees look at."""
    def described(s: Column, spelled: int) -> Column:
        match = s["match"]
        digits = F.length(_digits(match))
        kind = F.lit(0) if spelled else F.when((digits >= 12) & ~F.startswith(match, F.lit("+")), 2).otherwise(3)
        # What follows the at sign or the country code, in runs of characters.
        bare = F.regexp_replace(match, r"(?i)^.*?(?:@|[(\[]at[)\]]) ?" if spelled else r"^(?:\+[0-9]{1,3}(?![0-9]))?[^0-9]*", "")
        groups = F.split(bare, r"(?i) ?(?:\.|[(\[]dot[)\]]) ?" if spelled else "[^0-9]+")
        values = {"address": F.lit(spelled), "digits": F.length(_digits(bare)), "groups": F.size(groups),
                  "last": F.length(F.element_at(groups, -1)),
                  "dots": F.lit(0) if spelled else F.length(bare) - F.length(F.translate(bare, "./", "")),
                  "hint": s["before"].rlike(_HINTS).cast("int"), "joined": s["before"].rlike(r"\w$").cast("int")}
        return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"),
                        *[v.cast("double").alias(k) for k, v in values.items()])

    sources = ((F.when(text.rlike(r"[0-9][0-9 ()./-]{4}"), text), NUMBER, 0),
               (F.when(text.rlike(r"(?i)@|[(\[]at[)\]]"), text), SPELLED, 1))

    def spans(source: Column, pattern: str, spelled: int) -> Column:
        return F.transform(F.coalesce(_located(source, pattern), F.array().cast(_SPANS)), lambda s: described(s, spelled))

    return F.concat(*[spans(*one) for one in sources])


FEATURES = ("address", "digits", "groups", "last", "dots", "hint", "joined")


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _as_column(node, value: Callable[[str], Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(value(FEATURES[split.featureIndex()]) <= float(split.threshold()), _as_column(node.leftChild(), value)) \
        .otherwise(_as_column(node.rightChild(), value))


def _threshold(steps: list) -> float | None:
    """The lowest probability at which nearly all accepted spans are personal, or None.

    ``steps`` counts spans (``n``) and confirmed ones (``good``) at each probability ``p``, highest first. Confirmed
    spans tell which share of personal data carries the marks; a look with that share confirmed is personal throughout.
    """
    marked = sum(step.good ** 2 / step.n for step in steps) / max(sum(step.good for step in steps), 1)
    threshold, n, good = None, 0.0, 0.0
    for step in steps:
        n, good = n + step.n, good + step.good
        if marked >= LEAST_CONFIRMED and good >= LEAST_PRECISION * marked * n:
            threshold = step.p - 0.005
    return threshold


def train_span_judge(documents: DataFrame, text: str = "text") -> Callable[[Column], Column]:
    """Fit the trees on all proposals from all documents; gives the condition under which a proposal is accepted.

    Proposals that look the same are fitted as one with their number as its weight. Half of the texts set the threshold.
    Numbers and addresses have a threshold each. Without confirmed and unconfirmed proposals, or where no threshold is
    precise enough, none is accepted.
    """
    same_kind = F.filter("checked", lambda c: F.when(F.col("span.address") == 1, c["kind"] == 0).otherwise(c["kind"] >= 2))
    spans = written(documents.select(F.col(text).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]|(?i)[(\\[]at[)\\]]"))
                    .select(_proposed(F.col("text")).alias("proposed"), _checked(F.col("text")).alias("checked"),
                            F.pmod(F.xxhash64("text"), F.lit(2)).alias("held"))
                    .select(F.explode("proposed").alias("span"), "checked", "held")
                    .select("span.*", "held", _overlaps(F.col("span"), same_kind).cast("int").alias("label"))
                    .select(*FEATURES, "held", "label"), "proposed-spans")
    looks = written(spans.groupBy(*FEATURES, "held", "label").agg(F.count(F.lit(1)).cast("double").alias("times")), "span-looks")
    fitting = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(looks)
    if fitting.filter("held = 0").select("label").distinct().count() < 2:
        return lambda span: F.lit(False)
    model = GBTClassifier(labelCol="label", weightCol="times", maxIter=10, maxDepth=3, seed=7).fit(fitting.filter("held = 0"))
    steps = model.transform(fitting.filter("held = 1")).groupBy("address", F.round(vector_to_array("probability")[1], 2).alias("p")) \
        .agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.col("label")).alias("good")).orderBy(F.desc("p")).collect()
    # Above every probability where nothing may be accepted.
    numbers, addresses = (2.0 if least is None else least for least in (
        _threshold([step for step in steps if step.address == kind]) for kind in (0, 1)))

    def accept(span: Column) -> Column:
        margin = sum((F.lit(float(w)) * _as_column(t._java_obj.rootNode(), lambda name: span[name])
                      for t, w in zip(model.trees, model.treeWeights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= F.when(span["address"] == 1, addresses).otherwise(numbers)

    return accept


def find_personal_data(documents: DataFrame, accept: Callable[[Column], Column], doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Spans of personal data, one row per document row.

    ``checked`` holds the spans of the strict patterns and ``spans`` these and the accepted proposals that overlap none
    of them, both sorted by start and kind: structs of ``start``, ``kind`` (a number in ``KINDS``) and ``end``, in code
    points, end exclusive. Null and empty texts have no spans; other columns are ignored.
    """
    rows = documents.select(F.col(doc_id), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    worth = F.col("_text").rlike("[0-9@]|(?i)[(\\[]at[)\\]]")
    found = rows.select(doc_id, F.when(worth, _checked(F.col("_text"))).otherwise(empty).alias("checked"),
                        F.when(worth, F.filter(_proposed(F.col("_text")), accept)).alias("proposed"))
    more = F.transform(F.filter(F.coalesce("proposed", F.array()), lambda s: ~_overlaps(s, F.col("checked"))),
                       lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(doc_id, F.array_sort("checked").alias("checked"),
                        F.array_sort(F.concat("checked", F.when(F.size("proposed") > 0, more).otherwise(empty))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the name of its kind in brackets; overlapping spans leave one mark."""
    names = F.array(*[F.lit(k) for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            state["text"], kept, F.lit("["), F.get(names, span["kind"]), F.lit("]"))).otherwise(state["text"]).alias("text"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strictly checked spans, and all spans."""
    documents = load(spark, base_dir, "documents")
    found = find_personal_data(documents, train_span_judge(documents))

    def count(kind: int) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(spans_text(F.col("checked")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
