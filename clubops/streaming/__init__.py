"""Structured Streaming jobs: live dashboard tiles, activity feed, check-ins, tills and checkout."""
