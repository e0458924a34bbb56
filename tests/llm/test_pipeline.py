"""Every stage of the corpus pipeline over made-up documents with nulls, repeats and clashing column names."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _kept string, row int, kept boolean"


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(1)
    say = lambda n: " ".join("".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    shared = say(50)
    texts = [say(60) for _ in range(30)] + [f"{say(60)} {shared} {say(40)}" for _ in range(2)] + [None, "", " \n", "buy now " * 80]
    rows = [(i, t, "en", "s", None if t is None else len(t), "mine", 7, None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    path = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 30, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = {r["doc_id"]: r for r in found.collect()}
    assert set(range(30)) <= set(rows) and all(rows[i]["_kept"] == "mine" and rows[i]["row"] == 7 for i in range(30))
    if name == "repeated passages":
        assert rows[30]["n_chars"] == len(rows[30]["text"]) < 60 * 7 + 41 * 7 + 20
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run_packs_every_kept_document(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} >= set(range(3)) and all(len(r["ids"]) == r["length"] for r in rows)
