"""Batch jobs that write tables: staging loads, mart builds, merges and the dashboard refresh."""
