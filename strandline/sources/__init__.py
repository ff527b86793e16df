"""Readers: input tables, message topics, HTTP endpoints and landed NDJSON."""
