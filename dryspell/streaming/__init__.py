"""Incremental jobs on Structured Streaming: delta deliveries, zone monthly means, station files."""
