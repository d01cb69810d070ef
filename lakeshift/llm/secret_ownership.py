"""Secrets in texts, judged by who else has them.

Candidates are found by pattern. Their hashes are counted over the whole corpus by
distinct repository and owner: a value that many owners share is a copied example,
a value that one owner has looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.text import find_all, let
from lakeshift.workspace import read_table, shared_root

#: Kinds of candidates in their order: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24),
}
#: Kinds that always count as secrets; the others only when they are owner-specific.
BASE = ("assign", "access", "hex")
#: A value held by at least so many owners is a copied example.
COPIED_OWNERS = 3


def _running(start: Column, lengths: Column) -> Column:
    """``start``, and its sum with the lengths up to each one."""
    return F.aggregate(lengths, F.array(start), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))


def _ends(lengths: Column) -> Column:
    """The sum of the lengths up to each one.

    A growing array is copied at each step, so the sums are taken in blocks of about
    the root of the number of lengths, each from where the blocks before it end.
    """
    zero = F.lit(0)

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda x, y: x + y))
        return let(_running(zero, totals), lambda starts: F.flatten(F.transform(
            blocks, lambda b, i: F.slice(_running(F.get(starts, i), b), F.lit(2), F.size(b)))))

    def blocks(of: Column) -> Column:
        each = F.ceil(F.sqrt(F.size(of))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(of), each), lambda first: F.slice(of, first, each))

    return let(lengths, lambda of: let(blocks(of), of_blocks))


def _spans(text: Column, kind: str) -> Column:
    """Matches of one kind with start and end in characters: the pieces between matches give the places."""
    pattern, group, least = KINDS[kind]

    def place(pieces: Column, matches: Column, values: Column) -> Column:
        steps = F.transform(matches, lambda m, i: F.length(F.get(pieces, i)) + F.length(m))
        return let(_ends(steps), lambda ends: F.filter(F.transform(values, lambda v, i: F.struct(
            (F.get(ends, i) - F.length(F.get(matches, i))).alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"),
            F.get(ends, i).alias("end"), v.alias("value"))), lambda x: F.length(x["value"]) >= least))

    found = let(F.struct(F.split(text, pattern).alias("p"), find_all(text, pattern).alias("m"),
                         find_all(text, pattern, group).alias("v")), lambda x: place(x["p"], x["m"], x["v"]))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Every row's ``doc_id`` and ``candidates``, sorted by start and kind; a NULL text has none.

    The result is kept in the session's checkpoint folder without the texts.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
        F.monotonically_increasing_id().alias("row"),
        F.sort_array(F.concat(*(_spans(text, k) for k in KINDS))).alias("candidates")).checkpoint()


def judge_candidates(found: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """One row per candidate: its place, value, distinct repositories and owners, and ``live``.

    Rows of one value are first reduced to distinct repositories and owners where they
    lie, so a value in a third of all documents meets as a few counts. An unknown
    (NULL) owner counts as no owner.
    """
    each = found.where(F.size("candidates") > 0).select(
        "row", "doc_id", "repository", "owner", F.explode("candidates").alias("c")).select(
        "row", "doc_id", "repository", "owner", "c.*", F.sha2("c.value", 256).alias("value_hash"))
    owners = each.groupBy("value_hash").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    return each.join(owners, "value_hash").withColumn("live", F.col("owners") < copied_owners)


def redact(docs: DataFrame, judged: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mark``; a column ``n_chars`` follows the text.

    Rows that share a ``doc_id``, or have none, also lose each other's live-looking values.
    """
    live = judged.where("live").groupBy(F.col("doc_id").alias("secret_doc")).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("secrets"))
    row = docs.select(F.struct("*").alias("d")).join(live, F.col("d.doc_id").eqNullSafe(F.col("secret_doc")), "left")
    clean = F.when(F.col("secrets").isNull(), F.col("d.text")).otherwise(F.aggregate(
        "secrets", F.col("d.text"), lambda t, s: F.replace(t, s["value"], F.lit(mark))))
    changed = row.select(F.col("d").withField("text", clean).alias("d"))
    if "n_chars" in docs.columns:  # the stated length follows the text
        changed = changed.select(F.col("d").withField("n_chars", F.length("d.text").cast("long")).alias("d"))
    return changed.select("d.*")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without live-looking credentials. A document is a repository of its own, its source is the owner."""
    return redact(docs, judge_candidates(find_candidates(docs, F.col("doc_id"), F.col("source"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. A document is a repository of its own, its source is the owner."""
    found = find_candidates(read_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("source"))
    names = F.array(*(F.lit(k) for k in KINDS))
    judged = judge_candidates(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "rank", "end", "live"))).alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,live:boolean>>"))
    base = F.filter("s", lambda x: x["rank"] < len(BASE))

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda x: F.concat_ws(
            ":", F.get(names, x["rank"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count_of(rank: int) -> Column:
        return F.size(F.filter("s", lambda x: x["rank"] == rank)).cast("long")

    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", spans.alias("s")).select(
        "doc_id",
        *(count_of(k).alias(f"n_{name}") for k, name in enumerate(BASE)),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.filter("s", lambda x: (x["rank"] < len(BASE)) | x["live"])).alias("spans"),
        F.size(F.filter("s", lambda x: x["live"])).cast("long").alias("n_live"))
