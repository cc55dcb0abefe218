"""The stages of the corpus pipeline on made-up documents with nulls, repeats and clashing column names."""

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size string, taken string, key string, row string, component string, id string, name string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that reject a made-up junk word, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(50, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, source, None, "x", "x", "x", "x", "x", "x", "x") for i, text, source in rows], SCHEMA)


def texts_after(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in found.collect())


def test_quality_stage_drops_junk(spark, folder):
    rows = [(i, prose(i, 60) + (" junkword spamword" * 5 if i % 4 == 0 else ""), "a") for i in range(300)]
    kept = texts_after(corpus_pipeline.keep_good, spark, table(spark, rows + rows[1:2]), folder)
    assert not any("junkword" in text for _, text in kept) and len(kept) >= 215


def test_duplicate_stages_keep_one(spark, folder):
    base, other = prose(1, 100), prose(2, 100)
    docs = table(spark, [(1, base, "a"), (2, base.upper(), None), (2, base.upper(), None), (3, base + " end", "a"), (4, other, "a"),
                         (5, None, "a"), (6, "", "a")])
    exact = texts_after(corpus_pipeline.keep_one_copy, spark, docs, folder)
    assert exact == [(2, base.upper()), (3, base + " end"), (4, other), (6, "")]
    near = texts_after(corpus_pipeline.keep_one_version, spark, table(spark, [(i, t, "a") for i, t in exact]), folder)
    assert near == [(2, base.upper()), (4, other), (6, "")]


def test_benchmark_stage_drops_what_holds_an_item(spark, folder):
    rows = [(i, prose(100 + i, 80), "a") for i in range(60)] + [(70, f"{prose(3, 30)} {prose(50, 40)} {prose(4, 30)}", "a")]
    kept = texts_after(corpus_pipeline.keep_clear_of_benchmark, spark, table(spark, rows), folder)
    assert [i for i, _ in kept] == list(range(60))


def test_mixing_stage_replaces_its_columns(spark, folder):
    docs = table(spark, [(1, prose(1, 50), "a"), (2, prose(2, 70), None), (None, prose(3, 60), "b"), (4, None, "b"), (5, " ", "a")])
    found = corpus_pipeline.weigh_sources(spark, docs, folder)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r["size"] for i, r in rows.items()} == {1: 50, 2: 70, None: 60}
    assert all(0 < r.taken <= 2 * r["size"] for r in rows.values())


def test_stages_keep_an_empty_table_empty(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).count() == 0
