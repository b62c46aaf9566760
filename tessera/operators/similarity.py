"""Names that look alike, found without comparing every pair.

A name is the set of its three-character pieces, and two names are as similar as the share of pieces
they have in common. Pieces are ordered from rare to common. Names that reach a threshold must share one
of their first few pieces, so only those are joined; the names' sizes and the places of the shared
piece then leave out most of the pairs met, before whole sets are compared. No similar pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col


def name_pieces(name: str | Column) -> Column:
    """Distinct three-character pieces of a name; case and punctuation do not matter.

    A shorter name is one piece, and a name without letters or digits has none.
    """
    plain = F.trim(F.regexp_replace(F.upper(col(name)), r"[^\p{L}\p{Nd}]+", " "))
    runs = F.transform(F.sequence(F.lit(1), F.length(plain) - 2), lambda at: F.substring(plain, at, F.lit(3)))
    return F.array_distinct(F.when(F.length(plain) > 2, runs).when(F.length(plain) > 0, F.array(plain)).otherwise(F.array()))


def _first_pieces(names: DataFrame, frequency: DataFrame, threshold: float, side: str) -> DataFrame:
    """One row per name and piece that a similar name could share first."""
    ordered = (names.select("name", F.explode("pieces").alias("piece")).join(frequency, "piece")
               .groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("o")))
    size = F.size("o")
    first = F.slice("o", F.lit(1), size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    return (ordered.select(F.col("name").alias(side), F.col("o.piece").alias(f"{side}_pieces"), size.alias(f"{side}_size"), F.posexplode(first))
            .select(side, f"{side}_pieces", f"{side}_size", (F.col(f"{side}_size") - F.col("pos")).alias(f"{side}_rest"), "col.piece"))


def similar_names(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``left``, ``right``, ``similarity``) of distinct names that reach the threshold.

    Each input has one column of names. Null names and names without letters or digits have no partner.
    ``threshold`` lies above 0 and up to 1.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and up to 1")
    sides = []
    for names in (left, right):
        given = names.select(F.col(names.columns[0]).alias("name")).filter("name IS NOT NULL").distinct()
        sides.append(given.select("name", name_pieces("name").alias("pieces")).filter(F.size("pieces") > 0))
    frequency = sides[0].unionByName(sides[1]).select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    a, b = (_first_pieces(names, frequency, threshold, side) for names, side in zip(sides, ("left", "right"), strict=True))
    total = F.col("left_size") + F.col("right_size")
    met = (a.join(b, "piece")
           .filter(F.least("left_size", "right_size") >= threshold * F.greatest("left_size", "right_size") - 1e-9)
           .filter(F.least("left_rest", "right_rest") >= threshold / (1 + threshold) * total - 1e-9)
           .dropDuplicates(["left", "right"]))
    shared = F.size(F.array_intersect("left_pieces", "right_pieces"))
    return met.select("left", "right", (shared / (total - shared)).alias("similarity")).filter(F.col("similarity") >= threshold)
