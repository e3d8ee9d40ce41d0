"""From raw documents to token ids: quality, exact copies, near copies, source
mix and encoding, each stage over all that the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.byte_bpe import encode_texts, read_ranks
from granary.llm.exact_copies import group_equal_texts
from granary.llm.quality import accepted_documents, train
from granary.llm.shingle_join import similar_documents
from granary.llm.source_mixing import draw, sampling_plan
from granary.llm.staging import Stage
from granary.sources.files import read_source


# Columns that the stages add; documents may bring any other names.
ROW, CHANCE = "_corpus_row", "_corpus_chance"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row id of its own for every row, also where
    ``doc_id`` repeats or is null.  Row ids ascend with ``doc_id``, nulls last;
    they are settled once the result is written."""
    order = [F.asc_nulls_last("doc_id"), F.asc(ROW)]
    return (docs.withColumn(ROW, F.monotonically_increasing_id())
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose row id is a ``doc_id`` of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with row ids for the
    stages that follow."""
    return accepted_documents(numbered(docs), train(docs, read_source(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, group_equal_texts(docs, ROW).where("not kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component."""
    return _without(docs, similar_documents(docs, ROW).where("doc_id <> component_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target
    shares of the tokens."""
    chances = sampling_plan(docs, ROW).select(F.col("doc_id").alias(ROW), F.col("probability").alias(CHANCE))
    # Row ids can differ between runs; the draws should not.
    return docs.join(chances, ROW).where(draw("doc_id", "text") < F.col(CHANCE)).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids of every document."""
    return encode_texts(docs, read_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet
    and read back for the next one."""
    docs = read_source(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = Stage(stage(spark, docs, sf_dir), "corpus").table
    return docs
