"""Structured Streaming jobs: running rating and review counts kept in merge-updated tables."""
