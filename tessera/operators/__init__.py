"""DataFrame operators: reshaping, lookups, numbering, aggregation, profiling and audits."""
