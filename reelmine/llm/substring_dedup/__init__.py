"""Exact substring deduplication using suffix arrays over a sharded corpus."""
