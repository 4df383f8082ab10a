"""Structured Streaming jobs: staging append, first-seen dedup, fact merge, watermarked counts."""
