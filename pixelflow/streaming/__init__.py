"""Structured Streaming versions of the collector, enrichment, counters and gate."""
