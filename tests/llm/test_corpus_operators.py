"""The corpus operators on small made-up texts, against plain Python versions, with odd rows in every table."""

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from intentlake.llm import (components, decontamination, fingerprints, fm_index, line_dedup, near_duplicates, personal_data,
                            pieces, quality, sharding, toxicity, trie_join, warc)

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, id string, score string"


def sentence(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_search_finds_every_occurrence():
    text = np.random.default_rng(1).integers(1, 4, 500)
    phrases = np.array([[0, 1, 2], [1, 2, 3], [2, 2, 2], [0, 0, 3], [3, 9, 1]])
    index = fm_index.FMIndex(text)
    found, low, high = index.search(phrases, (phrases > 0).sum(axis=1))
    got = {int(p): sorted(index.locate(np.arange(a, b))) for p, a, b in zip(found, low, high)}
    for number, phrase in enumerate(phrases):
        word = phrase[phrase > 0]
        places = [i for i in range(len(text) - len(word) + 1) if (text[i:i + len(word)] == word).all()]
        assert got.get(number, []) == places


def test_contamination_marks_passages_and_leaves_clean_texts(spark):
    item = sentence(5, 20)
    docs = documents(spark, [sentence(1, 30) + " " + item.upper() + "!", sentence(2, 50), "", None, "only two"])
    tests = spark.createDataFrame([(7, item), (8, "two"), (9, None), (7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.count_hits(decontamination.find_contamination(docs, tests)).collect()}
    assert (got[0].n_hit, got[0]["items"], got[0].contaminated) == (20, ["7"], True)
    assert [got[i].n_hit for i in (1, 2, 3, 4)] == [0, 0, 0, 1] and got[3].n_words == 0
    assert decontamination.find_contamination(docs, tests.limit(0)).filter("size(items) > 0").count() == 0
    assert decontamination.find_contamination(docs.limit(0), tests).count() == 0


def test_trie_join_equals_all_pairs():
    random = np.random.default_rng(3)
    core = np.arange(40)
    sets = [np.sort(random.choice(60, random.integers(5, 45), replace=False)) for _ in range(30)]
    sets += [np.delete(core, random.integers(0, 40, 4)) for _ in range(30)]
    sizes = np.array([len(s) for s in sets])
    got = trie_join.overlap_in_trie(sets, sizes, sets, sizes, 75)
    for a, b in itertools.product(range(len(sets)), repeat=2):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert got[a, b] == (100 * both >= 75 * (sizes[a] + sizes[b] - both))


def test_long_chains_end_in_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (5, 5), (None, 3)], "a long, b long")
    got = dict(components.connected(links).collect())
    assert {got[i] for i in range(61)} == {0} and got[71] == 70 and 5 in got


def test_near_duplicates_are_grouped(spark):
    base = sentence(11, 120).split()
    near = " ".join(base[:60] + ["changed"] + base[61:])
    docs = documents(spark, [sentence(12, 80), " ".join(base), near, " ".join(base).upper(), "", None, "a b", "A  b", " "])
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(9)] == [0, 1, 1, 1, 4, 5, 6, 6, 8]
    assert got[6].n_shingles == 1 and got[4].n_shingles == got[8].n_shingles == 0
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_passages_in_most_documents_are_dealt_out_without_losing_links(spark, monkeypatch):
    """A passage in 60 of 90 texts; some texts are little more than it, some are edited copies of others."""
    passage = sentence(41, 25)
    texts = [f"{passage} {sentence(100 + i, i % 12)}" for i in range(60)] + [sentence(200 + i // 2, 40) for i in range(30)]
    texts = [t + " end" if i % 2 else t for i, t in enumerate(texts)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    monkeypatch.setattr(near_duplicates, "BUCKET_GRAMS", 50)
    monkeypatch.setattr(near_duplicates, "SETS_PER_SAMPLE", 1)
    seen = []
    find = near_duplicates.frequent_grams
    monkeypatch.setattr(near_duplicates, "frequent_grams", lambda *given: seen.append(find(*given)) or seen[-1])
    got = near_duplicates.find_near_duplicates(documents(spark, texts)).toPandas().set_index("doc_id").sort_index()
    assert got["component_id"].tolist() == group and got["n_shingles"].tolist() == [len(s) for s in sets]
    assert len(seen[0]) == 21


def test_later_copies_of_long_runs_go(spark):
    long, short = [sentence(i, 20) for i in (21, 22, 23)], sentence(24, 10)
    docs = documents(spark, ["\n".join([short, *long]), "\n".join(["own line", *long, short]), "\n".join(long), None, "", short])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_runs(docs).collect()}
    assert got[0].deleted_lines == 0 and got[1].text == f"own line\n{short}" and got[2].text == ""
    assert got[3].text is None and got[4].text == "" and got[5].text == short and got[1].id == "x"
    assert line_dedup.remove_repeated_runs(docs.limit(0)).count() == 0


def test_words_of_repeated_lines_are_counted_in_any_spacing(spark):
    tabs, unspaced = sentence(25, 60).replace(" ", "\t"), "".join(chr(0x4E00 + i) for i in range(120))
    wide, few = sentence(26, 30).replace(" ", "  "), unspaced[:60]
    docs = documents(spark, [text + end for text in (tabs, unspaced, wide, few) for end in ("\nfirst", "\nsecond")])
    got = [r.deleted_lines for r in line_dedup.remove_repeated_runs(docs).orderBy("doc_id").collect()]
    assert got == [0, 1, 0, 1, 0, 0, 0, 0]


def test_personal_data_of_made_up_people(spark):
    texts = ["write to ann@mail.example.org or +1 (555) 010-9999", "card 4111 1111-1111 1111, not 4111 1111 1111 1112",
             "host 10.0.0.7 and 999.1.1.1", None, "", "jo (at) mail (dot) org", "1 " * 3000]
    found = personal_data.find_personal_data(documents(spark, texts), lambda span: F.lit(True))
    got = {r.doc_id: r for r in found.select("doc_id", personal_data.spans_text(F.col("checked")).alias("checked"),
                                            personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert got[0].checked == "email:9:29,phone:33:50" and got[1].checked == "card:5:24" and got[2].checked == "ip:5:13"
    assert got[3].spans == got[4].spans == "" and got[5].spans == "email:0:22" and got[5].checked == ""


def test_numbers_in_running_text_are_proposed(spark):
    """Made-up numbers before a space, a full stop, a bracket and the end of the text."""
    texts = ["call 555-123-4567 now", "It is 555-123-4567. Call", "(tel. (555) 123 4567) or", "555.123.4567", "in 2019 we", "7" * 5000]
    found = personal_data.find_personal_data(documents(spark, texts), lambda span: F.lit(True))
    got = [r.spans for r in found.orderBy("doc_id").select(personal_data.spans_text(F.col("spans")).alias("spans")).collect()]
    assert got == ["phone:5:17", "phone:6:18", "phone:6:20", "phone:0:12", "", "card:0:5000"]


def test_trained_judge_adds_local_numbers_and_spelled_addresses(spark):
    """Made-up people: most numbers and addresses carry their marks, some do not, among dates and order numbers."""
    texts = []
    for i in range(240):
        number = f"{200 + i}-555-{1000 + 7 * i}"
        texts.append(f"{sentence(i, 5)} is +1 {number} or p{i}@mail.example.org on 2024-05-{10 + i % 20} item {10 ** 8 + i}")
    texts += [f"{sentence(i, 5)} is {300 + i}-555-{2000 + i} now" for i in range(80)]
    texts += ["reach me at 415-555-0134.", "jo (at) mail (dot) example (dot) org", "on 2024-05-17 item 100000999"]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs, personal_data.train_span_judge(docs))
    got = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert [got[i] for i in (320, 321, 322)] == ["phone:12:24", "email:0:36", ""]
    assert all(got[i].count("phone") == 1 for i in range(320)) and all(got[i].count(":") == 4 for i in range(240))


def test_fingerprints_follow_edits(spark):
    text = sentence(31, 300)
    rows = documents(spark, [text, text, text.replace(" w1", " other", 1), sentence(32, 300), "", None, "one"])
    got = [r.f for r in rows.orderBy("doc_id").select(fingerprints.order_minhash(F.col("text")).alias("f")).collect()]
    same = [np.mean(np.array(got[0]) == np.array(f)) for f in got]
    assert same[1] == 1 and same[2] > 0.8 and same[3] < 0.1 and got[4] == got[5] != got[6]


def test_shards_are_even_and_stable():
    names = tuple(f"s{i}" for i in range(10))
    full, fewer = sharding.fill_slots(names, 5003), sharding.fill_slots(names[:-1], 5003)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    moved = np.mean([a != b for a, b in zip(full, fewer) if a != 9])
    assert moved < 0.1
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 5000)


def test_archive_round_trip(spark, scratch_dir):
    big = b"WARC/1.1\r\n\r\n" + bytes(range(256)) * 1000
    pages = [("a", "http://x/1", big), ("b", None, big), ("c", "http://x/2", b""), ("d", "http://x/3", b"small"), ("e", "u", None)]
    path = os.path.join(scratch_dir, "archive")
    warc.write_archive(spark.createDataFrame(pages, "name string, uri string, body binary").repartition(3), path)
    got = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert bytes(got["b"].payload) == big and got["a"].refers_to == "b" and got["a"].record_type == "revisit"
    assert bytes(got["c"].payload) == bytes(got["e"].payload) == b"" and bytes(got["d"].payload) == b"small"
    with pytest.raises(ValueError):
        warc.body_of(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nff\r\nshort\r\n")


def test_pieces_restore_texts_and_take_the_best_path(spark):
    model = pieces.default_model()
    texts = ["The  house,\n\tthe houses ", "", None, "▁ and \U0001f642 \x00", "word " * 500, "x" * 5000]
    encoded = pieces.encode_texts(documents(spark, texts), model)
    assert encoded.filter("restored").count() == len(texts)
    decoded = {r.doc_id: r.decoded for r in pieces.decode_texts(encoded, model).collect()}
    assert [decoded[i] for i in range(6)] == [t or "" for t in texts]
    table = pieces.PieceTable({"a": (1, -2.0), "b": (2, -2.0), "ab": (3, -3.0), "ba": (4, -1.5), " ": (5, -1.0)}, [9] * 256, [])
    assert pieces.split_unit(" aba", table) == (5, 1, 4)
    words = spark.createDataFrame([("aba",), ("abab",), ("axb",)], "word string")
    got = {r.word: tuple(r.ids) for r in pieces.split_words(words, table).collect()}
    assert got == {w: pieces.split_unit(f" {w}", table) for w in ("aba", "abab")}


def test_classifiers_on_made_up_labels(spark):
    good = [sentence(i, 40) for i in range(60)]
    bad = [re.sub(" ", "!! ", sentence(i, 40).upper()) for i in range(100, 130)]
    rows = [(i, int(i < 60), t) for i, t in enumerate(good + bad)]
    examples = spark.createDataFrame(rows, "id long, label int, text string")
    model = quality.train_quality_model(examples)
    tried = documents(spark, [sentence(900, 40), sentence(901, 40).upper().replace(" ", "!! "), "", None])
    score = [r.score for r in quality.score_quality(tried, model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 > 0.3 > score[1] and score[2] == score[3]
    insults = [(i, int(i % 3 == 0), sentence(i, 40) + (" blockhead" if i % 3 == 0 else "")) for i in range(90)]
    index = toxicity.build_index(spark.createDataFrame(insults, "id long, label int, text string"))
    tried = documents(spark, [sentence(902, 40), "you Blockhead", "", None])
    got = toxicity.score_toxicity(tried, index).orderBy("doc_id").collect()
    assert got[1].score > 0.7 > 0.3 > got[0].score and got[2].score == got[3].score and len(got[1].evidence) == 15
    assert toxicity.build_index(examples.limit(0)).score(np.zeros(0, int), np.zeros(0))[1] == []


def test_copies_of_toxic_examples_are_found_whatever_their_words(spark):
    """Made-up insults: one in most toxic examples, and a toxic example of words that no other one holds."""
    rare = "thou mouldy turnip of a lackwit go boil thy beard"
    rows = [(i, int(i % 3 == 0), sentence(i, 40) + (" blockhead" if i % 3 == 0 else "")) for i in range(300)] + [(900, 1, rare)]
    index = toxicity.build_index(spark.createDataFrame(rows, "id long, label int, text string"))
    got = toxicity.score_toxicity(documents(spark, [rare.replace("go", "now"), sentence(902, 40)]), index).orderBy("doc_id").collect()
    assert got[0].evidence[0] == 900 and got[0].score > 0.7 > got[1].score


def test_span_judge_is_fitted_on_every_look(spark, monkeypatch):
    """The numbers are made up: one text for each number of digits in the first and in the last group."""
    seen = []

    class Recorder:
        def __init__(self, **_):
            pass

        def fit(self, rows):
            seen.append(rows.agg({"times": "sum"}).first()[0])
            raise StopIteration
    monkeypatch.setattr(personal_data, "GBTClassifier", Recorder)
    texts = spark.range(300 * 200).selectExpr(
        "concat('no ', repeat('1', int(id / 200) + 20), ' ', repeat('2', int(id % 200) + 1)) AS text").union(
        spark.range(20).selectExpr("concat('call +49 30 12345', id) AS text"))
    try:
        personal_data.train_span_judge(texts)
    except StopIteration:
        pass
    assert seen == [texts.where("pmod(xxhash64(text), 2) = 0").count()]
