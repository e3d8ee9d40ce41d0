"""Every stage decides about each row by itself, whatever its id."""

from __future__ import annotations

import pytest

import corpus_pipeline
from granary.llm import quality
from granary.llm.staging import Stage
from tests.llm.test_corpus_operators import words

A, B, C = words(80, 1), words(80, 2), words(80, 3)


@pytest.fixture()
def table(spark):
    def make(*rows):
        docs = spark.createDataFrame([(k, t, "en", "web") for k, t in rows], "doc_id long, text string, lang string, source string")
        return Stage(corpus_pipeline.numbered(docs.repartition(3)), "rows").table
    return make


def trained(spark):
    """A classifier that takes texts like A for good and texts like B for bad."""
    docs = spark.createDataFrame([(i, f"{B if i % 2 else A} {i}") for i in range(100)], "doc_id long, text string")
    return quality.train(docs, docs.selectExpr("doc_id", "1 - doc_id % 2 AS quality"))


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_row_ids_are_unique_and_ascend_with_the_document(table):
    rows = table((5, A), (None, A), (1, A), (1, A), (None, B), (3, C)).orderBy(corpus_pipeline.ROW).collect()
    assert [r.doc_id for r in rows] == [1, 1, 3, 5, None, None]
    assert len({r[corpus_pipeline.ROW] for r in rows}) == 6


def test_one_row_of_equal_texts_stays(spark, table):
    docs = table((1, A), (1, A), (5, A), (5, B), (None, A), (None, C), (None, C))
    assert left(corpus_pipeline.distinct_documents(spark, docs, "")) == sorted([(1, A), (5, B), (None, C)], key=str)


def test_one_row_of_similar_texts_stays(spark, table):
    docs = table((1, A), (5, A + " end"), (5, B), (None, A + " tail"), (None, C), (None, C + " tail"))
    kept = left(corpus_pipeline.dissimilar_documents(spark, docs, ""))
    assert [(k, t.removesuffix(" tail")) for k, t in kept] == sorted([(1, A), (5, B), (None, C)], key=str)


def test_quality_is_decided_per_row(spark, table):
    model = trained(spark)
    docs = table((1, A), (1, B), (None, A), (None, B))
    assert left(quality.accepted_documents(docs, model)) == sorted([(1, A), (None, A)], key=str)


def test_rows_without_an_id_are_sampled_one_by_one(spark, table):
    docs = table(*[(None, words(20, i)) for i in range(200)])
    assert 0 < corpus_pipeline.mixed_documents(spark, docs, "").count() < 200


def test_columns_of_any_name_pass_all_stages(spark):
    names = ["probability", "row_id", "component_id", "kept", "sieve_map", "score"]
    docs = spark.createDataFrame([(i, words(40, i), "en", "web", *range(6)) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    table = Stage(corpus_pipeline.numbered(docs), "rows").table
    model = trained(spark)
    assert set(names) <= set(quality.accepted_documents(table, model).columns)
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents, corpus_pipeline.mixed_documents):
        table = Stage(stage(spark, table, ""), "rows").table
        assert set(names) <= set(table.columns) and table.count() > 0
    assert corpus_pipeline.encoded_documents(spark, table, "").count() == table.count()
