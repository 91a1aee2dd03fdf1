"""Incremental maintenance of the hourly load table: batch upserts and Structured Streaming."""
