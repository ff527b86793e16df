"""Structured Streaming queries: landing, per-batch metrics and streaming aggregates."""
