"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group stand in order of their ids, every ``ARITY`` neighbours
have a parent, and the groups' roots form one more tree. No sort finds a leaf's place: the ids of a
group are bits in bitmaps of 32,768 ids each, a directory holds how many ids lie before each bitmap,
and counting the bits below an id gives its rank. Subtrees of several levels are then built at once:
their digests are put in an array by rank, so a tree of a billion leaves takes three steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookups import bounded
from tessera.operators.numbering import surrogate_key
from tessera.session import scratch_path

ARITY = 3
LEVELS = 8
BITMAP_BITS = 15
# Bits of a bitmap's number that each further directory takes off, so that none has a long run.
DIRECTORY_BITS = (17, 16)
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def starts(counts: DataFrame, bits: Sequence[int] = DIRECTORY_BITS) -> DataFrame:
    """Add ``start`` to rows of (``tree``, ``bucket``, ``ids``): how many ids the tree has in earlier buckets.

    Buckets are added up within parents first and the parents by themselves, so no task adds up more
    than about 100,000 rows however thinly the ids are spread.
    """
    parent = F.shiftright("bucket", bits[0]) if bits else F.lit(0)
    earlier = Window.partitionBy("tree", "parent").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    own = counts.withColumn("parent", parent).withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    if bits:
        totals = counts.groupBy("tree", parent.alias("bucket")).agg(F.sum("ids").alias("ids"))
        above = starts(totals, bits[1:]).select("tree", F.col("bucket").alias("parent"), F.col("start").alias("above"))
        own = own.join(above, ["tree", "parent"]).withColumn("start", F.col("start") + F.col("above")).drop("above")
    return own.drop("parent")


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``position``, the rank of ``id`` in its ``tree`` from 0, and ``size``, the tree's number of ids."""
    spark = leaves.sparkSession
    bucket, bit = F.shiftright("id", BITMAP_BITS), F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    path = scratch_path(spark, "id-bitmaps")
    leaves.groupBy("tree", bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap")).write.parquet(path)
    bitmaps = spark.read.parquet(path)
    counts = bitmaps.select("tree", "bucket", F.bitmap_count("bitmap").alias("ids"))
    sizes = counts.groupBy("tree").agg(F.sum("ids").alias("size"))
    directory = starts(counts).drop("ids").join(sizes, "tree").join(bitmaps, ["tree", "bucket"])
    found = leaves.withColumn("bucket", bucket).join(directory, ["tree", "bucket"])
    whole = (bit / 8).cast("int")
    last = F.conv(F.hex(F.substring("bitmap", whole + 1, F.lit(1))), 16, 10).cast("long")
    below = last.bitwiseAND(F.expr("shiftleft(1L, cast(id & 7 AS int)) - 1"))
    rank = F.bitmap_count(F.substring("bitmap", F.lit(1), whole)) + F.bit_count(below)
    return found.withColumn("position", F.col("start") + rank).drop("bucket", "bitmap", "start")


def subtrees(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Add ``top`` and ``proof`` within the subtree to nodes that arrive subtree by subtree."""
    rest = None
    for batch in batches:
        found = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        keys = np.stack([found[c].to_numpy() for c in ("tree", "block")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        last = int(edges[-1]) if len(edges) else 0
        if last:
            yield with_proofs(found.slice(0, last), [0, *edges.tolist()], levels)
        rest = found.slice(last)
    if rest is not None and len(rest):
        yield with_proofs(rest, [0, len(rest)], levels)


def with_proofs(nodes: pa.Table, edges: list[int], levels: int) -> pa.RecordBatch:
    """The nodes of whole subtrees, which start at ``edges``, with ``top`` and ``proof``."""
    slot = nodes["position"].to_numpy() % ARITY**levels
    sizes = nodes["size"].to_numpy()
    height = sum((sizes > ARITY**level).astype(np.int64) for level in range(levels))
    digests = np.array(nodes["digest"].to_pylist(), object)
    before, after, tops, steps = [], [], [], []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        level = np.empty(end - start, object)
        level[slot[start:end]] = digests[start:end]
        level = level.tolist()
        firsts = []
        for _ in range(height[start]):
            firsts.append(len(before))
            parents = []
            for at in range(0, len(level), ARITY):
                run = level[at : at + ARITY]
                before += ["".join(run[:i]) for i in range(len(run))]
                after += ["".join(run[i + 1 :]) for i in range(len(run))]
                parents.append(sha256("".join(run).encode()).hexdigest())
            level = parents
        tops += level * (end - start)
        steps.append((np.array(firsts, np.int64) + slot[start:end, None] // ARITY ** np.arange(len(firsts))).ravel())
    taken = pa.array(np.concatenate(steps).astype(np.int64))
    pairs = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(taken) for side in (before, after)], ["before", "after"])
    proof = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(height))), pa.int32()), pairs)
    columns = [*(c.combine_chunks() for c in nodes.columns), pa.array(tops, pa.string()), proof]
    return pa.RecordBatch.from_arrays(columns, [*nodes.column_names, "top", "proof"])


def climbed(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``root`` and ``proof`` to nodes of (``tree``, ``size``, ``position``, ``digest``, ...), so many levels a step."""
    spark, span = nodes.sparkSession, ARITY**levels
    keyed = nodes.withColumn("block", F.floor(F.col("position") / span))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema) + f", top string, proof {PROOF}"
    path = scratch_path(spark, "subtrees")
    keyed.repartition("tree", "block").sortWithinPartitions("tree", "block").mapInArrow(lambda b: subtrees(b, levels), schema).write.parquet(path)
    done = spark.read.parquet(path)
    tops = done.filter(F.col("position") % span == 0).select(
        "tree", F.ceil(F.col("size") / span).alias("size"), F.col("block").alias("position"), F.col("top").alias("digest"))
    if tops.filter("size > 1").isEmpty():
        return done.withColumnRenamed("top", "root").drop("block")
    above = climbed(tops, levels).select("tree", F.col("position").alias("block"), "root", F.col("proof").alias("__above"))
    return (done.drop("top").join(bounded(above), ["tree", "block"])
            .withColumn("proof", F.concat("proof", "__above")).drop("block", "__above"))


def merkle_manifest(leaves: DataFrame, group: str = "source", ident: str = "doc_id", digest: str = "leaf",
                    carry: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """One row per listed leaf: group, id, digest, ``subroot``, ``root``, ``proof`` and the carried columns.

    ``leaves`` has a row digest per id. Within a group leaves ascend by id; groups stand in order of
    their names, null first. A proof lists, level by level up to the root, the digests before and
    after the node. A manifest lists an id once per group: exact repeats are one leaf, and of rows that
    differ the smallest digest is listed. Rows without an id are not listed. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    path = scratch_path(spark, "leaves")
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # keeps the order and is never null
    values = F.struct(F.col(digest).alias("digest"), F.struct(F.lit(0), *carry).alias("carried"))
    (leaves.filter(F.col(ident).isNotNull()).groupBy(name.alias("name"), F.col(ident).cast("long").alias("id"))
     .agg(F.min(values).alias("row")).select("name", "id", "row.*").write.parquet(path))
    listed = spark.read.parquet(path)
    names = surrogate_key(listed.select("name").distinct(), "tree", [F.col("name")], start=0)
    trees = climbed(ranked(listed.join(bounded(names), "name").drop("name")), levels)
    roots = trees.filter("position = 0").select(F.lit(0).cast("long").alias("tree"), F.lit(names.count()).cast("long").alias("size"),
                                                F.col("tree").alias("position"), F.col("root").alias("digest"))
    whole = (climbed(roots, levels).join(names.withColumnRenamed("tree", "position"), "position")
             .select(F.col("position").alias("tree"), "name", F.col("digest").alias("subroot"), F.col("root").alias("__root"),
                     F.col("proof").alias("__above")))
    return trees.join(bounded(whole), "tree").select(
        F.when(F.col("name") != "", F.substring("name", 2, 1 << 30)).cast(leaves.schema[group].dataType).alias(group),
        F.col("id").cast(leaves.schema[ident].dataType).alias(ident), F.col("digest").alias(digest), "subroot",
        F.col("__root").alias("root"), F.concat("proof", "__above").alias("proof"),
        *[F.col("carried")[c].alias(c) for c in carry])
