"""The whole pipeline over small made-up tables in which every stage has something to do."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from tests.llm.conftest import prose


def text(seed: int, words: int = 90) -> str:
    return prose(seed, words).replace("\n", " ")


@pytest.fixture
def tables(spark, tmp_path):
    clean = {k: text(k) for k in range(1, 200)}
    junk = {k: text(k).replace(" ", " ### ") for k in range(1001, 1200)}
    item = " ".join(text(5001).split()[:40])
    line = "This line stands in two documents."
    odd = {
        2001: clean[7], 2002: clean[7] + " one more", 2003: text(2003) + " " + item + " " + text(2004),
        2005: text(2005) + "\n" + line, 2006: line + "\n" + text(2006), 2007: text(2007, 3000)}
    rows = [*clean.items(), *junk.items(), *odd.items(), (None, text(3001)), (2007, odd[2007])]
    spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in clean] + [(i, 0, 0) for i in junk]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), set(clean)


def test_each_stage_takes_effect(spark, tables):
    folder, clean = tables
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settle(stage(spark, docs, folder), "stage")
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in seen.items()}
    odd = {2001, 2002, 2003, 2005, 2006, 2007, None}
    assert ids["quality"] == clean | odd
    assert ids["lines"] == clean | odd - {2001}  # its only line stands in an earlier document
    assert [r.text for r in seen["lines"].where("doc_id = 2006").collect()] == [text(2006)]
    assert ids["near copies"] == clean | odd - {2001, 2002}
    assert ids["benchmark leaks"] == ids["packing"] == clean | odd - {2001, 2002, 2003}
    # Rows that share an id are decided together, so both rows of this text are packed.
    assert Counter(r.piece for r in seen["packing"].where("doc_id = 2007").collect())[0] == 2
