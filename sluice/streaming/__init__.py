"""Structured Streaming forms of the cleaners, driven by ``foreachBatch``."""
