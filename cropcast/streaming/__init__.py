"""Structured Streaming jobs: weather deliveries and NDVI readings."""
