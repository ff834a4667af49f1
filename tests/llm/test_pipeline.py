"""Every stage of the corpus pipeline on small made-up tables with missing and repeated ids."""

import os

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture()
def stored(spark, scratch_dir):
    """Write texts as documents, and a benchmark and labels beside them; gives the documents and the folder."""
    def store(rows):
        documents = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
        tables = {"documents": (documents, SCHEMA), "benchmark": ([(1, sentence(5, 20))], "item_id long, text string"),
                  "labels": ([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int")}
        for name, (values, schema) in tables.items():
            spark.createDataFrame(values, schema).write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return spark.read.parquet(os.path.join(scratch_dir, "documents.parquet")), scratch_dir
    return store


def left(stage, spark, stored):
    kept = stage(spark, *stored)
    assert kept.columns == stored[0].columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_row_of_each_group_stays_with_or_without_ids(spark, stored):
    copied, other, lone = sentence(1, 60), sentence(2, 60), sentence(3, 60)
    tables = stored([(1, copied), (1, copied), (2, copied), (None, copied), (None, other), (None, other), (2, lone), (3, None), (4, "")])
    got = left(corpus_pipeline.keep_one_of_each_group, spark, tables)
    assert got == sorted([(1, copied), (None, other), (2, lone), (3, None), (4, "")], key=str)


def test_contaminated_rows_go_and_clean_ones_of_the_same_id_stay(spark, stored):
    dirty, clean = f"{sentence(6, 10)} {sentence(5, 20)}", sentence(7, 50)
    tables = stored([(1, dirty), (1, clean), (None, dirty), (None, clean), (2, None), (3, "")])
    got = left(corpus_pipeline.drop_contaminated, spark, tables)
    assert got == sorted([(1, clean), (None, clean), (2, None), (3, "")], key=str)


def test_repeated_lines_go_with_documents_that_were_nothing_else(spark, stored):
    line = sentence(8, 60)
    got = corpus_pipeline.drop_repeated_lines(spark, *stored([(1, line), (2, line), (3, f"own\n{line}"), (4, None), (5, "")])).collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in got} == {(1, line, len(line)), (3, "own", 3), (4, None, None), (5, "", 0)}


def test_all_stages_take_odd_rows_and_an_empty_table(spark, stored):
    _, folder = stored([(i, sentence(20 + i, 30)) for i in range(4)] + [(None, sentence(40, 30)), (9, None), (9, "")])
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"] and tokens.filter("n_tokens != size(token_ids)").count() == 0
    _, folder = stored([])
    assert corpus_pipeline.run(spark, folder).count() == 0
