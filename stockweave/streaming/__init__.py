"""Structured Streaming jobs: keeping the snapshot current and gating or sampling ticks."""
