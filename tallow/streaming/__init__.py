"""Structured Streaming: the live transaction topic, per-card location state and
idempotent per-batch sinks."""
