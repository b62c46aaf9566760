"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from leaves of random hyperplanes, as many as it takes for two vectors at
the threshold to share one. It is refined by joining neighbours of neighbours, and its links at or
above the threshold form components. Where a vector's list is saturated by its own component, it is
enlarged by the nearest vectors beyond, so that links between tight groups are found too. Rounds go
on until they change practically nothing and an exact search for some vectors misses no more links
than allowed. Members of a component are then compared in blocks, which counts every link without
writing it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import acos, ceil, log1p, log as ln, pi

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import slices, sorted_groups, sorted_runs, weight_slices
from tessera.operators.graph import linked_components
from tessera.session import checkpoint_root

log = logging.getLogger(__name__)

LEAF = 256
LEAF_LIMIT = 1024
BLOCK = 1024
# An audit goes on until it has met this many links or searched for every vector, in blocks of so many vectors.
AUDIT_LINKS = 500
AUDIT_VECTORS = (200, 10_000)
# Share of linked vectors that may change their component in the last round.
SETTLED = 0.001
LINKS = "id long, other long, similarity double, beyond boolean"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component a finite number."""
    return (vector.isNotNull() & F.exists(vector, lambda x: x != 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def unit_rows(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_links(ids: np.ndarray, rows: np.ndarray, groups: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each vector's ``count`` nearest others among the given ones, as the columns of ``LINKS``.

    If all of these are of the vector's own group, its nearest ones beyond the group are added.
    """
    size = min(count, len(ids) - 1)
    if size < 1:
        return ids[:0], ids[:0], np.empty(0), np.empty(0, bool)
    near = rows @ rows.T
    np.fill_diagonal(near, -2)
    top = np.argpartition(-near, size - 1, axis=1)[:, :size]
    full = np.flatnonzero((groups[top] == groups[:, None]).all(1))
    one, other, value = np.repeat(np.arange(len(ids)), size), top.ravel(), np.take_along_axis(near, top, 1).ravel()
    if len(full):
        rest = np.where(groups[full, None] == groups, -2, near[full])
        top = np.argpartition(-rest, size - 1, axis=1)[:, :size]
        more = np.take_along_axis(rest, top, 1).ravel()
        there = more > -2
        one = np.concatenate((one, np.repeat(full, size)[there]))
        other, value = np.concatenate((other, top.ravel()[there])), np.concatenate((value, more[there]))
    return ids[one], ids[other], value, groups[one] != groups[other]


def links_in_groups(batches: Iterator[pd.DataFrame], key: str, count: int) -> Iterator[pd.DataFrame]:
    """The best links inside every group of vectors, from rows that arrive sorted by ``key``.

    Groups are cut into slices of ``LEAF_LIMIT`` vectors. Small ones share a frame, which would take longer to
    make and to send than their links.
    """
    for frame, edges in sorted_runs(batches, key):
        cuts = [at for start, end in pairwise(edges) for at in range(start, end, LEAF_LIMIT)] + edges[-1:]
        for first, last in weight_slices(np.diff(cuts).tolist(), LEAF_LIMIT):
            part = frame.iloc[cuts[first] : cuts[last]]
            ids, groups, vectors = (part[c].to_numpy() for c in ("id", "component", "vector"))
            found = [best_links(ids[a:b], unit_rows(vectors[a:b]), groups[a:b], count)
                     for a, b in pairwise(at - cuts[first] for at in cuts[first : last + 1])]
            yield pd.DataFrame(dict(zip(("id", "other", "similarity", "beyond"), map(np.concatenate, zip(*found)))))


def leaf_bits(total: int) -> int:
    """Number of hyperplanes that cut so many vectors into leaves."""
    return max(0, ceil(np.log2(max(total, 1) / LEAF)))


def trees_needed(total: int, threshold: float, recall: float) -> int:
    """Partitions after which two vectors at the threshold have shared a leaf with probability ``recall``."""
    together = (1 - acos(min(max(threshold, -1), 1)) / pi) ** leaf_bits(total)
    return 1 if together >= 1 else ceil(ln(max(1 - recall, 1e-6)) / log1p(-max(together, 1e-6)))


def leaf_links(entries: DataFrame, total: int, neighbours: int, trees: int, seed: int) -> DataFrame:
    """Links inside the leaves of ``trees`` random partitions of the space."""
    bits = leaf_bits(total)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                rows = unit_rows(part["vector"].flatten().to_numpy().reshape(-1, size))
                for tree in range(trees):
                    planes = np.random.default_rng([seed, tree, size]).standard_normal((size, bits + 1))
                    sides = rows @ planes
                    leaf = (sides[:, :bits] > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(rows), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((leaf * trees + tree) * 100_003 + size), pa.array(sides[:, bits]), *part.columns],
                        ["leaf", "side", *part.schema.names])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return links_in_groups(batches, "leaf", neighbours)  # neighbours lie close along the last plane's normal

    return (entries.select("id", "component", "vector")
            .mapInArrow(place, "leaf long, side double, id long, component long, vector array<float>")
            # a leaf that holds a large group is cut between tasks along the same line as between slices
            .repartitionByRange("leaf", "side").sortWithinPartitions("leaf", "side").mapInPandas(link, LINKS))


def nearest(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest distinct others of every vector, in its component and beyond it."""
    order = Window.partitionBy("id", "beyond").orderBy(F.desc("similarity"), "other")
    return (links.groupBy("id", "other").agg(F.max("similarity").alias("similarity"), F.max("beyond").alias("beyond"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).drop("rank"))


def refine(graph: DataFrame, entries: DataFrame, neighbours: int) -> DataFrame:
    """Better links found among the neighbours (both ways) of each vector."""
    both = graph.unionByName(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "similarity", "beyond"))
    lists = nearest(both, 2 * neighbours).select(F.col("id").alias("centre"), F.col("other").alias("id"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return links_in_groups(batches, "centre", 3)

    found = (lists.join(entries.select("id", "component", "vector"), "id").repartition("centre")
             .sortWithinPartitions("centre").mapInPandas(meet, LINKS))
    return nearest(graph.unionByName(found), neighbours)


def with_components(entries: DataFrame, components: DataFrame) -> DataFrame:
    """The vectors with their component; one without links is its own."""
    return (entries.drop("component").join(components.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))


def mark_beyond(graph: DataFrame, components: DataFrame) -> DataFrame:
    """The links, marked anew where they lead out of a component."""
    here = components.select(F.col("node").alias("id"), F.col("component").alias("here"))
    there = components.select(F.col("node").alias("other"), F.col("component").alias("there"))
    return graph.join(here, "id", "left").join(there, "other", "left").select(
        "id", "other", "similarity", (F.coalesce("here", "id") != F.coalesce("there", "other")).alias("beyond"))


def audit(entries: DataFrame, size: int, seed: int, threshold: float) -> tuple[float, DataFrame | None]:
    """Share of the links of some vectors that lie inside a component, and links that do not.

    Vectors are drawn by hash, ``size`` of them first, until they have ``AUDIT_LINKS`` links or all have been
    drawn, so a table with few links is searched as a whole and never passes without evidence.
    """
    turn = F.xxhash64("id", F.lit(seed))
    left, links, lost, leaving = entries.withColumn("turn", turn), 0, 0, None
    while links < AUDIT_LINKS:
        picked = left.select("id", "component", "vector", "turn").orderBy("turn", "id").limit(size).toPandas()
        if picked.empty:
            break
        met, missed, found = searched_links(entries, picked, threshold)
        links, lost = links + met, lost + missed
        leaving = found if leaving is None else leaving.unionByName(found)
        last, size = picked.iloc[-1], AUDIT_VECTORS[1]
        left = left.filter((F.col("turn") > int(last["turn"])) | ((F.col("turn") == int(last["turn"])) & (F.col("id") > int(last["id"]))))
    return 1 - lost / (links or 1), leaving


def searched_links(entries: DataFrame, picked: pd.DataFrame, threshold: float) -> tuple[int, int, DataFrame]:
    """Compare a bounded number of vectors with all: their links, how many leave a component, and those.

    Of the links that lead out of a component, each vector's strongest per batch is returned.
    """
    known = {n: (part["id"].to_numpy(), part["component"].to_numpy(), unit_rows(part["vector"]))
             for n, part in picked.groupby(picked["vector"].map(len))}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, BLOCK):
            for length, part in batch.groupby(batch["vector"].map(len)):
                if length in known:
                    ids, groups, rows = known[length]
                    near = rows @ unit_rows(part["vector"]).T
                    links = (near >= threshold) & (ids[:, None] != part["id"].to_numpy())
                    lost = links & (groups[:, None] != part["component"].to_numpy())
                    hit = np.flatnonzero(links.any(1))
                    best = np.where(lost[hit], near[hit], -2).argmax(1)
                    yield pd.DataFrame({"id": ids[hit], "other": part["id"].to_numpy()[best], "similarity": near[hit, best],
                                        "beyond": lost[hit].any(1), "links": links[hit].sum(1), "lost": lost[hit].sum(1)})

    found = (entries.select("id", "component", "vector").mapInPandas(search, f"{LINKS}, links long, lost long")
             .checkpoint(eager=True))
    links, lost = found.agg(F.sum("links"), F.sum("lost")).first()
    return links or 0, lost or 0, found.filter("beyond").select("id", "other", "similarity", "beyond")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links`` of every member, compared with its whole component in blocks."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "component")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("block", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
             .select("block", "component", "own", "id", "copies", "vector"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, "block"):
            rows, copies, own = unit_rows(group["vector"]), group["copies"].to_numpy(), group["own"].to_numpy()
            linked = (rows @ rows.T >= threshold) & (group["component"].to_numpy()[:, None] == group["component"].to_numpy())
            if own.min() != own.max():  # pairs inside one block are counted in that block's own group
                linked &= own[:, None] != own
            else:
                np.fill_diagonal(linked, False)
            yield pd.DataFrame({"id": group["id"].values, "n_links": linked @ copies})

    return (dealt.repartition("block").sortWithinPartitions("block").mapInPandas(count, "id long, n_links long")
            .groupBy("id").agg(F.sum("n_links").alias("n_links")))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, neighbours: int = 10, trees: int = 4,
                    least_recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``threshold``. Null, zero and non-finite vectors
    link with nothing, nor do vectors of different lengths with each other. Equal vectors are
    compared once. Rows without an id take no part and come out with null results. Other columns
    are ignored, and an empty table gives no rows. ``trees`` partitions are made at a time. Every
    round but the last joins components, so the rounds come to an end.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    valid = given.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    entries = valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint(eager=True)
    total = entries.count()
    grouped, graph, seed = entries.withColumn("component", F.col("id")), None, 0
    while seed * trees < trees_needed(total, threshold, least_recall):
        links = leaf_links(grouped, total, neighbours, trees, seed)
        graph = nearest(graph.unionByName(links) if graph else links, neighbours).checkpoint(eager=True)
        seed += 1
    components = linked_components(graph.filter(F.col("similarity") >= threshold), "id", "other").checkpoint(eager=True)
    while True:
        grouped = with_components(entries, components)
        fresh = leaf_links(grouped, total, neighbours, trees, seed)
        graph = refine(nearest(mark_beyond(graph, components).unionByName(fresh), neighbours), grouped, neighbours).checkpoint(eager=True)
        # earlier components stay joined, also where closer neighbours have replaced the link between them
        links = graph.filter(F.col("similarity") >= threshold).select("id", "other").unionByName(
            components.select(F.col("node").alias("id"), F.col("component").alias("other")))
        before, components = components, linked_components(links, "id", "other").checkpoint(eager=True)
        linked, changed = (components.join(before.withColumnRenamed("component", "before"), "node", "left")
                           .agg(F.count("*"), F.count_if(~F.col("component").eqNullSafe(F.col("before")))).first())
        seed += 1
        log.info("neighbour graph: %d of %d linked vectors changed their component", changed, linked)
        if changed > SETTLED * linked:
            continue
        size = min(max(AUDIT_LINKS * total // max(linked, 1), AUDIT_VECTORS[0]), AUDIT_VECTORS[1])
        recall, lost = audit(with_components(entries, components), size, seed, threshold)
        log.info("neighbour graph: recall %.3f", recall)
        if recall >= least_recall or lost is None:
            break
        graph = graph.unionByName(lost)
    members = entries.join(components, entries["id"] == components["node"]).select("id", "copies", "vector", "component")
    named = (entries.join(count_links(members, threshold), "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(named, "vector").select("id", "n_links", "component_id")
    alone = (given.filter(~(F.col("id").isNotNull() & usable(F.col("vector"))))
             .select("id", F.when(F.col("id").isNotNull(), 0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_column)
