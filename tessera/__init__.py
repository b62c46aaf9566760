"""tessera: billing conformance, reference-data lookups and data-quality audits on Spark.

The library turns raw insurance-broking billing extracts and mapping workbooks into one
conformed billing table in USD, and audits warehouse tables for key uniqueness and
referential integrity. Every operator is a plain function from DataFrames to DataFrames;
the jobs in :mod:`tessera.plans` compose them and read their inputs from a folder of
Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
