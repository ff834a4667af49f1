"""Near copies, hard negatives and dataset proofs on small made-up rows, against plain Python versions."""

import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from intentlake.llm import hard_negatives, manifest, minhash_dedup

WORDS = [f"w{i}" for i in range(400)]


def edited_copies(seed, size, copies, changed):
    random = np.random.default_rng(seed)
    base = random.choice(WORDS, size)
    for copy in range(copies):
        text = base.copy()
        text[random.choice(size, changed * (copy > 0), replace=False)] = f"new{copy}"
        yield " ".join(text)


def components(sets, percent):
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_signatures_share_a_key_within_the_guaranteed_distance():
    """Whatever 19 symbols differ, two signatures share a key."""
    random = np.random.default_rng(5)
    base = random.integers(0, 2 ** 16, 50).astype(np.uint16)
    for _ in range(300):
        other = base.copy()
        other[random.choice(50, 19, replace=False)] ^= 1
        keys = minhash_dedup.chunk_keys(np.stack((base, other)))
        assert set(keys[0]) & set(keys[1])
    worst = base.reshape(10, 5).copy()
    worst[:, :2] ^= 1
    keys = minhash_dedup.chunk_keys(np.stack((base, worst.reshape(-1))))
    assert not set(keys[0]) & set(keys[1])


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    texts = [t for seed in range(12) for t in edited_copies(seed, 90, 12, seed % 4)]
    texts += ["", None, " \t ", "one two", "One  TWO", "one two three four", "x" * 5000, texts[0].upper(), texts[0]]
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for w in split]
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, set_id int, key string")
    want = components(sets, 80)
    for block in (minhash_dedup.BLOCK_SHINGLES, 300):
        monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", block)
        got = minhash_dedup.group_near_copies(rows).orderBy("doc_id").collect()
        assert [r.component_id for r in got] == want and [r.n_shingles for r in got] == [len(s) for s in sets]
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    unnamed = spark.createDataFrame([(None, texts[0]), (3, texts[0]), (None, texts[20])], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in minhash_dedup.group_near_copies(unnamed).collect()} == {
        (None, 3, False), (3, 3, True), (None, None, True)}
    assert minhash_dedup.group_near_copies(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        minhash_dedup.group_near_copies(rows, percent=50)


def plain_negatives(rows, anchors):
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in set(anchors) & set(usable):
        label, vector = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items() if i != anchor)
        for below, positive in [s for s in scores if usable[s[1]][0] == label][:5]:
            fitting = [(-s, i) for s, i in scores if usable[i][0] != label and 80 * -below <= 100 * -s <= 100 * -below]
            found |= {(anchor, positive, rank, i, -below, s) for rank, (s, i) in enumerate(fitting[:5], 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 300.0, 3e6])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size):
    """Vectors of few directions, so that ties are common, in several blocks, with unusable rows among them."""
    random = np.random.default_rng(int(size))
    rows = [(i, int(random.integers(0, 3)), [float(x) * size for x in random.integers(-2, 5, 6) / 4]) for i in range(300)]
    rows += [(300, None, [1.0] * 6), (301, 1, None), (302, 1, [1.0, None] * 3), (303, 1, [float("nan")] * 6),
             (304, 1, [float("inf")] * 6)]
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "_CHUNK", 16)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, range(0, 310, 10)) and got.count() > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_and_other_lengths(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (2, 2, [0.9, 0.0]), (3, 2, [1.0]), (4, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain_top(hashes):
    while len(hashes) > 1:
        hashes = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0]


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_manifest_equals_a_plain_tree_and_proves_every_row(spark, monkeypatch, levels):
    """Groups of 1 to 41 rows, one of them without a name; ids may be missing or repeat."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 5, "a": 1, "b": 41, "z": 17, "é": 16}
    rows = [(i if i else None, lang, f"text {i}", "x") for lang, size in sizes.items() for i in range(size)]
    rows += [(3, "b", "text 3", "x"), (3, "b", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, proof string")
    leaves = table.withColumn("leaf", manifest.row_hash(F.col("doc_id"), F.col("text"))).repartition(5)
    built = manifest.build_manifest(leaves).withColumn("again", manifest.fold_proof(F.col("leaf"), F.col("proof"))) \
        .withColumn("wrong", manifest.fold_proof(F.sha2("leaf", 256), F.col("proof"))).collect()

    def encoded(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    tops = {}
    for lang in sizes:
        own = sorted(((i is not None, i or 0, digest(encoded(i), encoded(text))) for i, group, text, _ in rows if group == lang))
        tops[lang] = plain_top([h for _, _, h in own])
    root = plain_top(list(tops.values()))
    assert len(built) == len(rows)
    assert all(r.subroot == tops[r.lang] and r.root == r.again == root != r.wrong for r in built)
    assert manifest.build_manifest(leaves.limit(0)).count() == 0
