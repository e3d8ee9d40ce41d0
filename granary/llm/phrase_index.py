"""Texts of a test set inside training documents, found by a positional
inverted index.

The index is made of segments, each over some of the documents.  A segment
keeps together all places where a term stands; the first posting of a document
also holds its text.  A phrase is looked up by its two rarest terms: their
postings, moved back by the terms' places in the phrase, must name the same
start.  The document's own words then confirm the match.

What is looked up is written before it meets the index, so that Spark knows its
size and broadcasts it only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.letters import ascii_lower
from granary.llm.sieve import sift
from granary.llm.staging import Stage
from granary.sources.files import read_source

PHRASE_WORDS = 10
# Everything of ASCII but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z as a-z;
    null has none."""
    folded = ascii_lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Stage:
    """A written index with a row per word of every text: ``term``, ``row`` (a
    number of the document's own, also where keys repeat or are null) and
    ``place``, counted from 0.

    The row at place 0 also has the document's ``doc_id``, ``text`` and
    ``n_words``; elsewhere these are null.  A text without words has that row
    only, with a null term.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), split_words(F.col(text)).alias("words"))
    places = texts.select("row", "doc_id", "text", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("place", "term"))
    place = F.coalesce("place", F.lit(0))
    return Stage(places.select("term", "row", place.alias("place"), *(F.when(place == 0, F.col(c)).alias(c) for c in ("doc_id", "text", "n_words")))
                       .sortWithinPartitions(F.xxhash64("term")), "phrase-index")


def cut_phrases(items: DataFrame, key: str = "item_id", text: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """``(item_id, words)``: every run of ``size`` words of each text, or all
    words where there are fewer.  Texts without words have no phrase."""
    texts = items.select(F.col(key).alias("item_id"), split_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (texts.select("item_id", "words", F.explode(starts).alias("start"))
                 .select("item_id", F.slice("words", F.col("start"), size).alias("words")).distinct())


def number_phrases(phrases: DataFrame) -> DataFrame:
    """``(phrase, terms)``: the distinct ``words`` of ``phrases`` under numbers."""
    return Stage(phrases.select(F.col("words").alias("terms")).distinct()
                        .select(F.monotonically_increasing_id().alias("phrase"), "terms"), "phrases").table


def rarest_terms(index: DataFrame, phrases: DataFrame, count: int) -> DataFrame:
    """``(phrase, term, offset, lists)``: the ``count`` rarest terms of each
    phrase and how many those are, as a phrase can have fewer.  Phrases with a
    term that no document has are left out."""
    terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    frequency = (index.select("term").join(terms.select("term").distinct(), "term")
                      .groupBy("term").agg(F.count("*").alias("frequency")))
    own = Window.partitionBy("phrase")
    # A term that stands twice in a phrase is looked up by its first place.
    ranked = (terms.groupBy("phrase", "term").agg(F.min("offset").alias("offset")).join(frequency, "term", "left")
                   .withColumn("missing", F.max(F.col("frequency").isNull()).over(own)).where("not missing")
                   .withColumn("rank", F.row_number().over(own.orderBy("frequency", "offset"))).where(F.col("rank") <= count))
    return Stage(ranked.select("phrase", "term", "offset", F.max("rank").over(own).alias("lists")), "rarest-terms").table


def _words_of(index: DataFrame, found: DataFrame) -> DataFrame:
    """``(row, words)`` of the documents in ``found``, and of a few more."""
    texts = index.where("n_words > 0").select("row", "text")
    return sift(texts, "row", found, "row").select("row", split_words(F.col("text")).alias("words"))


def exact_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(row, start, phrase, size)`` wherever a document has the terms of a
    phrase side by side; ``phrases`` as ``number_phrases`` gives them."""
    lists = (index.select("term", "row", "place").join(rarest_terms(index, phrases, 2), "term")
                  .select("row", (F.col("place") - F.col("offset")).alias("start"), "phrase", "lists").where("start >= 0"))
    starts = Stage(lists.groupBy("row", "start", "phrase", "lists").count().where("count = lists")
                        .select("row", "start", "phrase"), "phrase-starts").table
    return (_words_of(index, starts).join(starts, "row").join(phrases, "phrase")
                 .where(F.slice("words", F.col("start") + 1, F.size("terms")) == F.col("terms"))
                 .select("row", "start", "phrase", F.size("terms").alias("size")))


def near_matches(index: DataFrame, phrases: DataFrame, distance: int) -> DataFrame:
    """``(row, place, phrase)`` wherever all terms of a phrase stand, in any
    order, at most ``distance`` words from its rarest one, which is at
    ``place``."""
    places = (index.select("term", "row", "place").join(rarest_terms(index, phrases, 1), "term")
                   .select("row", "place", "phrase"))
    places = Stage(places, "phrase-places").table
    low = F.greatest(F.col("place") - distance, F.lit(0))
    around = F.slice("words", low + 1, F.col("place") - low + distance + 1)
    return (_words_of(index, places).join(places, "row")
                 .join(phrases, "phrase").where(F.size(F.array_except("terms", around)) == 0).select("row", "place", "phrase"))


def find_items(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` per row of ``docs``.

    ``n_hit`` counts the words inside any run of ``size`` words that an item
    has too (an item with fewer words counts whole), ``item_ids`` lists those
    items as sorted strings.  Null and blank texts have no words; rows whose
    keys repeat or are null are judged one by one; repeated items and items
    without an id, which is then left out of the list, do no harm.
    """
    index = build_index(docs).table
    cut = Stage(cut_phrases(items, size=size), "item-phrases").table
    phrases = number_phrases(cut)
    found = Stage(exact_matches(index, phrases), "phrase-matches").table

    own = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("row", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    hits = (spans.select("row", F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)).alias("new"))
                 .groupBy("row").agg(F.sum("new").alias("n_hit")))
    owners = cut.join(phrases, F.col("words") == F.col("terms")).select("phrase", F.col("item_id").cast("string").alias("item"))
    listed = (found.select("row", "phrase").distinct().join(owners, "phrase")
                   .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("item_ids")))
    return (index.where("n_words is not null").select("row", "doc_id", F.col("n_words").cast("bigint").alias("n_words"))
                 .join(hits, "row", "left").join(listed, "row", "left")
                 .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                         F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_items(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
