"""Benchmark passages in training documents, found with a positional inverted index.

Each benchmark item is cut into windows of consecutive words. The index holds where
the rarest words of these windows stand in the corpus. Lists of two such words,
moved by the words' offsets in the window, intersect where the window may start;
the words standing there then confirm the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.text import terms
from lakeshift.workspace import read_table, shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Word lists up to this many rows are sent to every task; longer ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def phrases(items: DataFrame, words_each: int) -> DataFrame:
    """Distinct windows of the items' words, each with the ids of the items that hold it.

    An item of fewer words is one window; one without words, or NULL, has none.
    """
    words = F.col("words")
    last = F.greatest(F.size(words) - words_each, F.lit(0))
    return (items.select(F.col("item_id").cast("string").alias("item_id"),
                         terms(F.translate("text", UPPER, LOWER)).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(
                words, i + 1, F.lit(words_each)))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def _anchors(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The two rarest words of every phrase whose words all occur in the corpus."""
    wanted_terms = wanted.select("phrase", F.posexplode(F.transform("phrase", F.lower)).alias("offset", "term"))
    vocabulary = _small(wanted_terms.select("term").distinct())
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).select(F.lower("term").alias("term")).join(
        vocabulary, "term").groupBy("term").count()
    ranked = wanted_terms.join(counts, "term", "left").select(
        "phrase", "term", "offset", F.coalesce("count", F.lit(0)).alias("count"),
        F.row_number().over(Window.partitionBy("phrase").orderBy(F.col("count").asc_nulls_first(), "offset")).alias("rank"),
        F.min(F.coalesce("count", F.lit(0))).over(Window.partitionBy("phrase")).alias("least"))
    return ranked.where("rank <= 2 and least > 0").select("phrase", "term", "offset", "rank")


def find_passages(docs: DataFrame, wanted: DataFrame, *, slop: int = 0) -> DataFrame:
    """Places where the two rarest words of a phrase stand as in the phrase, give or take ``slop`` words.

    Returns ``doc_id``, ``start`` (the word at which the phrase would begin) and
    ``phrase``. With ``slop`` 0 these are candidates for the exact phrase; with more,
    they are proximity matches.
    """
    shared_root(docs.sparkSession)
    anchors = _anchors(docs, wanted).checkpoint()
    placed = docs.select("doc_id", F.posexplode(terms(F.col("text"))).alias("position", "term"))
    postings = placed.withColumn("term", F.lower("term")).join(
        _small(anchors.select("term").distinct()), "term").checkpoint()
    lists = postings.join(_small(anchors), "term").select(
        "doc_id", "phrase", "rank", (F.col("position") - F.col("offset")).alias("start"))
    first, second = lists.where("rank = 1"), lists.where("rank = 2")
    if slop:
        second = second.select("doc_id", "phrase", F.col("start").alias("other"))
        both = first.join(second, ["doc_id", "phrase"]).where(F.abs(F.col("start") - F.col("other")) <= slop)
    else:
        both = first.join(second, ["doc_id", "phrase", "start"])
    alone = first.where(F.size("phrase") == 1)
    return both.select("doc_id", "start", "phrase").unionByName(
        alone.select("doc_id", "start", "phrase")).where("start >= 0 or %d > 0" % slop).distinct()


def mark_contaminated(docs: DataFrame, items: DataFrame, *kept: Column, words_each: int = 10) -> DataFrame:
    """The columns ``kept`` of every row with ``n_words``, ``n_hit`` and the sorted ``items`` found in its text.

    ``n_hit`` counts the words inside any occurrence of a window. A NULL text has no words.
    Rows may repeat a ``doc_id`` or have none, and empty tables give no hits.
    """
    shared_root(docs.sparkSession)
    wanted = phrases(items, words_each).checkpoint()
    # Rows may share a number: what is found for one is confirmed in the text of each.
    number = F.coalesce("doc_id", F.lit(-1))
    found = find_passages(docs.select(number.alias("doc_id"), "text"), wanted).join(_small(wanted), "phrase")
    per_doc = found.groupBy(F.col("doc_id").alias("_found_doc")).agg(F.sort_array(F.collect_list(F.struct(
        "start", F.size("phrase").alias("length"), "phrase", "items"))).alias("_found"))
    words = terms(F.coalesce("text", F.lit("")))
    # What is kept is put together after the join, so that a text moves once even if it is part of it.
    rows = docs.withColumn("_number", number).join(
        per_doc, F.col("_number") == F.col("_found_doc"), "left").select(
        F.struct(*kept).alias("kept"), words.alias("words"), F.col("_found").alias("found"))
    exact = F.filter("found", lambda m: F.translate(F.array_join(F.slice(
        F.col("words"), m["start"] + 1, m["length"]), " "), UPPER, LOWER) == F.array_join(m["phrase"], " "))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(acc: Column, m: Column) -> Column:
        end = m["start"] + m["length"]
        return F.struct(F.greatest(acc["end"], end).alias("end"),
                        (acc["hit"] + F.greatest(end - F.greatest(m["start"], acc["end"]), F.lit(0))).alias("hit"))

    rows = rows.select("kept", F.size("words").cast("long").alias("n_words"),
                       F.coalesce(exact, F.array().cast(per_doc.schema["_found"].dataType)).alias("found"))
    rows = rows.select("kept", F.explode(F.array(F.struct(
        "n_words", F.aggregate("found", zero, cover, lambda a: a["hit"].cast("long")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda m: m["items"])))).alias("items")))).alias("m"))
    return rows.select("kept.*", "m.*")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    row = F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row")
    return mark_contaminated(docs, items, row).where("n_hit = 0").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    marked = mark_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               F.col("doc_id"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
