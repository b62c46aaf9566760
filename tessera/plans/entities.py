"""Client entity resolution across billing systems.

A client record is one (DataSource, SystemId) of the conformed feeds. Records that share a
party id or a DUNS number describe the same legal entity; sharing is transitive, so the
entities are the connected components of records linked through those identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.lookups import hot_key_join
from tessera.plans.billing import BillingInputs
from tessera.session import checkpoint_root


def record_identifiers(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client records and their identifiers.

    Party ids count when present, different from the record's own SystemId and not an
    'UNKNOWN…' placeholder; DUNS numbers when exactly nine digits and not all zeros. The two
    kinds are tagged so that a party id never matches a DUNS number.
    """
    rows = silver.filter(F.col("SystemId").isNotNull()).select(
        F.concat(F.col("DataSource"), F.lit("|"), F.col("SystemId")).alias("node"),
        "DataSource", "SystemId", "PartyId", "DunsNumber")
    # Records and both identifier kinds derive from these rows; materialise the narrow
    # projection once instead of conforming every feed three times.
    checkpoint_root(silver.sparkSession)
    rows = rows.checkpoint(eager=True)
    records = rows.select("node", "DataSource", "SystemId").distinct()
    party = rows.filter(F.col("PartyId").isNotNull() & (F.col("PartyId") != F.col("SystemId"))
                        & ~F.col("PartyId").startswith("UNKNOWN")) \
        .select("node", F.concat(F.lit("P:"), F.col("PartyId")).alias("ident"))
    duns = rows.filter(F.col("DunsNumber").rlike(r"^[0-9]{9}\z") & (F.col("DunsNumber") != "000000000")) \
        .select("node", F.concat(F.lit("D:"), F.col("DunsNumber")).alias("ident"))
    return records, party.unionByName(duns)


def resolve_entities(silver: DataFrame) -> DataFrame:
    """One row per record: EntityId (smallest 'DataSource|SystemId' of its component) and size."""
    records, idents = record_identifiers(silver)
    labels = connected_components(records.select("node"), idents)
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ComponentSize"))
    # one entity can hold much of the records, so its key is spread
    out = hot_key_join(records.join(labels, "node"), sized.withColumnRenamed("component", "__entity"), "component",
                       "__entity", "inner")
    return out.select("DataSource", "SystemId", F.col("component").alias("EntityId"), "ComponentSize")


def client_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client records of all feeds grouped into entities through shared party ids or DUNS numbers."""
    return resolve_entities(BillingInputs(spark, source_dir).all_silver(lookups=()))
