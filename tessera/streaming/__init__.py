"""Incremental versions of the billing and detail jobs on Structured Streaming."""
