"""Fixity audit of replicated WARC archives with Merkle trees.

Every record of an archive is hashed, and the hashes of the records in each
byte range are hashed again, level by level, up to one root per archive. Two
replicas are compared at the roots, and only ranges that differ are opened.
Their records are matched by id, so records that merely moved, because one
before them was lost or cut short, count as sound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_dir

ARCHIVE_RECORDS = 2_000
RANGE_BYTES = 1 << 18
FANOUT = 16


def archive_records(pages: DataFrame) -> DataFrame:
    """Lay pages (page_id, url, html) out as WARC resource records.

    An archive holds the records of 2,000 consecutive page ids in id order.
    Returns archive, offset, length, page_id and ``digest``, the SHA-256 of
    the record's bytes. Null urls and pages are written as empty; pages
    without an id go to archive -1; equal ids are ordered by digest.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    rows = (pages.select("page_id", record.cast("binary").alias("record"))
            .select("page_id", F.coalesce(F.floor(F.col("page_id") / ARCHIVE_RECORDS), F.lit(-1)).alias("archive"),
                    F.octet_length("record").cast("bigint").alias("length"), F.sha2("record", 256).alias("digest")))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                       "length", "page_id", "digest")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """One level up: the hash over a range's children in order of their place."""
    divisor = RANGE_BYTES if level == 1 else FANOUT
    return (nodes.groupBy("archive", F.floor(F.col("place") / divisor).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("children"))
            .select("archive", "place", F.sha2(F.to_json("children").cast("binary"), 256).alias("digest")))


def build_tree(records: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Write the tree of every archive below ``folder`` and return its levels,
    records first and roots last."""
    spark = records.sparkSession
    node = F.sha2(F.concat_ws(":", "offset", "length", "digest").cast("binary"), 256)
    rows = records.groupBy("archive", F.col("offset").alias("place")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list(node))).alias("digest"))
    tree = []
    for level in range(levels + 1):
        rows.write.parquet(f"{folder}/{level}")
        tree.append(spark.read.parquet(f"{folder}/{level}"))
        rows = _parents(tree[-1], level + 1)
    return tree


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hashes differ, or that only one replica has."""
    return left.alias("l").join(right.alias("r"), ["archive", "place"], "full").where(
        ~F.col("l.digest").eqNullSafe(F.col("r.digest")))


def _unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records without an equal one of the same id in the other replica, and
    the side they are on. Of several equal records, the last are left over."""
    place = F.struct("offset", "length")
    sides = left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))
    held = sides.groupBy("archive", "page_id", "digest").agg(*(
        F.sort_array(F.collect_list(F.when(F.col("side") == side, place))).alias(side) for side in ("left", "right")))
    rest = [held.where(F.size(own) > F.size(other)).select(
        "archive", "page_id", F.lit(own).alias("side"),
        F.inline(F.slice(own, F.size(other) + 1, F.size(own) - F.size(other))))
        for own, other in (("left", "right"), ("right", "left"))]
    return rest[0].union(rest[1])


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records (archive, offset, length, page_id, digest) that differ between
    two replicas.

    Returns archive, offset, page_id, length and ``damage``: ``changed``, or
    ``missing`` from the right replica, or ``extra`` in it. Offset and length
    are those of the left replica, except for extra records. Equal replicas,
    and two empty ones, give no rows.
    """
    spark = left.sparkSession
    folder = fresh_dir(spark, "fixity")
    left.write.parquet(f"{folder}/left-records")
    right.write.parquet(f"{folder}/right-records")
    left, right = (spark.read.parquet(f"{folder}/{side}-records") for side in ("left", "right"))
    end = max(side.agg(F.max("offset")).first()[0] or 0 for side in (left, right))
    levels = 1
    while end >= RANGE_BYTES * FANOUT ** (levels - 1):
        levels += 1
    trees = [build_tree(side, f"{folder}/{name}", levels) for side, name in ((left, "left"), (right, "right"))]
    open_ = _differing(trees[0][-1], trees[1][-1]).select("archive", "place")
    for level in range(levels - 1, 0, -1):
        parent = open_.withColumnRenamed("place", "parent")
        below = [tree[level].withColumn("parent", F.floor(F.col("place") / FANOUT))
                 .join(parent, ["archive", "parent"], "left_semi") for tree in trees]
        open_ = _differing(*below).select("archive", "place")
    records = [side.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES))
               .join(open_, ["archive", "place"], "left_semi").drop("place") for side in (left, right)]
    nth = F.row_number().over(Window.partitionBy("archive", "page_id", "side").orderBy("offset"))
    value = {(c, side): F.max(F.when(F.col("side") == side, F.col(c))) for c in ("offset", "length") for side in ("left", "right")}
    return (_unmatched(*records).withColumn("nth", nth).groupBy("archive", "page_id", "nth").agg(
        *(F.coalesce(value[c, "left"], value[c, "right"]).alias(c) for c in ("offset", "length")),
        F.when(value["offset", "right"].isNull(), "missing").when(value["offset", "left"].isNull(), "extra")
        .otherwise("changed").alias("damage")).select("archive", "offset", "page_id", "length", "damage"))
