"""Structured Streaming jobs: routing, silver upserts and live rollups."""
