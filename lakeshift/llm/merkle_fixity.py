"""Find corrupted records of an archive by comparing hash trees with a replica.

Every record has a place: an archive and an offset in it. Records are hashed where
they lie; the hashes of each offset range are hashed again, range upon wider range, up
to one root per archive. Two replicas are compared from the roots down, and only
ranges whose hashes differ are looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.workspace import shared_root

#: Bytes in the smallest offset range, and how many ranges make one of the next level.
RANGE_BYTES, FAN_OUT = 1 << 18, 16


def hash_records(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``record_id`` and the SHA-256 ``hash`` of each record's ``content``.

    The id is hashed with the content, and NULL content differs from empty content.
    """
    shared_root(records.sparkSession)
    body = F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit("").cast("binary")), 256)
    return records.select("archive", "offset", "record_id", F.sha2(F.concat_ws(
        "|", F.col("record_id").cast("string"), F.col("content").isNull().cast("string"), body), 256).alias("hash")).checkpoint()


def build_tree(hashed: DataFrame) -> list[DataFrame]:
    """Levels of ``archive``, ``range`` and ``hash``, from the smallest ranges to one root per archive.

    A hash covers the hashes below it in offset order; equal offsets are ordered by hash. A
    range holds few records or ranges, however large its archive is.
    """
    level = hashed.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("range"), "offset", "hash")
    levels = []
    while True:
        children = F.transform(F.sort_array(F.collect_list(F.struct("offset", "hash"))), lambda c: F.concat_ws(
            ":", c["offset"].cast("string"), c["hash"]))
        nodes = level.groupBy("archive", "range").agg(F.sha2(F.array_join(children, ","), 256).alias("hash")).checkpoint()
        levels.append(nodes)
        if not (nodes.agg(F.max("range")).first()[0] or 0):
            return levels
        level = nodes.select("archive", F.floor(F.col("range") / FAN_OUT).alias("range"), F.col("range").alias("offset"), "hash")


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    theirs = theirs.select(*keys, F.col("hash").alias("other"))
    return ours.select(*keys, "hash").join(theirs, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other")))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that are not the same in both: ``archive``, ``offset``, ``record_id``, ``finding``.

    ``finding`` is ``altered``, ``missing`` (not in the replica at that place, or fewer
    times) or ``unexpected`` (only there, or more often). Equal archives give no rows, and
    so do empty ones.
    """
    ours, theirs = hash_records(records), hash_records(replica)
    trees = [build_tree(ours), build_tree(theirs)]
    height = max(map(len, trees))
    for tree, hashed in zip(trees, (ours, theirs), strict=True):
        while len(tree) < height:  # the shorter tree repeats its roots, which then differ
            tree.append(tree[-1])
    suspects = None
    for one, other in zip(*(reversed(t) for t in trees), strict=True):
        if suspects is not None:
            below = suspects.select("archive", F.col("range").alias("parent"))
            one, other = (x.withColumn("parent", F.floor(F.col("range") / FAN_OUT)).join(
                below, ["archive", "parent"], "left_semi") for x in (one, other))
        suspects = _differing(one, other, ["archive", "range"]).select("archive", "range").checkpoint()
    inside = [x.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).join(
        suspects, ["archive", "range"], "left_semi") for x in (ours, theirs)]
    place = ["archive", "offset", "record_id"]
    surplus = inside[0].withColumn("n", F.lit(1)).unionByName(inside[1].withColumn("n", F.lit(-1))).groupBy(
        *place, "hash").agg(F.sum("n").alias("n")).where("n != 0")
    return surplus.groupBy(*place).agg(F.max("n").alias("most"), F.min("n").alias("least")).select(
        *place, F.when(F.col("least") > 0, "missing").when(F.col("most") < 0, "unexpected").otherwise("altered").alias("finding"))
