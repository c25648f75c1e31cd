"""Fixity of archive replicas: find damaged records by comparing hash trees.

A record is a run of bytes at an offset of an archive file.  Records are hashed; the hashes
of the records that start in one range of offsets, taken in offset order, give the leaf of
that range; ``FANOUT`` neighbouring nodes give the node above them, up to one root per file.
Replicas that agree have equal roots.  Where roots differ, only the children of differing
nodes are compared, so the work of an audit follows the damage and not the archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage

LEAF_BYTES = 1 << 20
FANOUT_BITS = 4  # 16 children per node


def record_hashes(records: DataFrame) -> DataFrame:
    """``(file, offset, length, record_hash)`` of records ``(file, offset, payload)``.

    Equal rows count once.  A null payload hashes unlike an empty one; rows without a file or
    offset belong to file ``""`` or offset -1.
    """
    payload = F.col("payload").cast("binary")
    return records.select(
        F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
        F.coalesce(F.octet_length(payload), F.lit(0)).cast("long").alias("length"),
        F.coalesce(F.sha2(payload, 256), F.lit("missing")).alias("record_hash")).distinct()


def _node(ordered: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(ordered), lambda x: F.concat_ws(":", *[x[k] for k in (
        "place", "part", "hash")])), ","), 256)


def tree(hashes: DataFrame, levels: int, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """All nodes ``(file, level, place, hash)`` of the trees over :func:`record_hashes`.

    Level 0 holds one node per range of ``leaf_bytes`` offsets; ``place`` counts ranges, and a
    parent's place is its children's divided by the fan-out.  A group is at most the records
    that start in one range, or the children of one node.
    """
    part = F.struct(F.col("offset").alias("place"), F.col("length").alias("part"), F.col("record_hash").alias("hash"))
    level = (hashes.groupBy("file", F.expr(f"offset div {leaf_bytes}").alias("place"))
             .agg(_node(F.collect_list(part)).alias("hash")).withColumn("level", F.lit(0)))
    nodes = [level]
    for number in range(1, levels + 1):
        child = F.struct("place", F.lit(0).alias("part"), "hash")
        level = (level.groupBy("file", F.shiftright("place", FANOUT_BITS).alias("parent"))
                 .agg(_node(F.collect_list(child)).alias("hash"))
                 .select("file", F.col("parent").alias("place"), "hash", F.lit(number).alias("level")))
        nodes.append(level)
    return reduce(DataFrame.unionByName, nodes).select("file", "level", "place", "hash")


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose value differs between two tables, or that only one of them has."""
    a = left.select(*keys, F.col(value).alias("_a"))
    b = right.select(*keys, F.col(value).alias("_b"))
    return a.join(b, keys, "full").where(~F.col("_a").eqNullSafe(F.col("_b")))


def audit(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Records of two replicas ``(file, offset, payload)`` that do not agree.

    Returns ``(file, offset, length, status, original_hash, replica_hash)`` with the status
    ``changed``, ``missing`` (from the replica) or ``added`` (to it).  Both replicas are read
    once; the hashes and trees are saved under the checkpoint folder, and the descent reads
    only those.  Two empty replicas agree.
    """
    sides = [cut_lineage(record_hashes(x)) for x in (original, replica)]
    last = max((x.agg(F.max("offset")).first()[0] or 0) for x in sides) // leaf_bytes
    levels = -(-last.bit_length() // FANOUT_BITS)  # enough for one root per file
    a, b = [cut_lineage(tree(x, levels, leaf_bytes)) for x in sides]
    suspects = None
    for level in range(levels, -1, -1):
        x, y = [t.where(F.col("level") == level) for t in (a, b)]
        if suspects is not None:
            parent = suspects.select("file", F.col("place").alias("parent"))
            x, y = [t.withColumn("parent", F.shiftright("place", FANOUT_BITS)).join(parent, ["file", "parent"], "left_semi")
                    for t in (x, y)]
        suspects = cut_lineage(_differing(x, y, ["file", "place"], "hash").select("file", "place"))
    x, y = [s.withColumn("place", F.expr(f"offset div {leaf_bytes}")).join(suspects, ["file", "place"], "left_semi")
            .groupBy("file", "offset").agg(F.max("length").alias("length"),
                                           F.array_join(F.sort_array(F.collect_set("record_hash")), ",").alias("hash"))
            for s in sides]
    both = (x.withColumnsRenamed({"length": "_la", "hash": "original_hash"})
            .join(y.withColumnsRenamed({"length": "_lb", "hash": "replica_hash"}), ["file", "offset"], "full")
            .where(~F.col("original_hash").eqNullSafe(F.col("replica_hash"))))
    status = (F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "added")
              .otherwise("changed"))
    return both.select("file", "offset", F.coalesce("_la", "_lb").alias("length"), status.alias("status"),
                       "original_hash", "replica_hash")
