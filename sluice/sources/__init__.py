"""Readers: log tables, the Kafka log stream and deployment settings."""
