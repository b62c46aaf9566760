"""Column-level building blocks: key normalisation, parsing, calendar and banding."""
