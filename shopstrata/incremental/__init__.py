"""Persistent tables updated incrementally across runs, used by both batch refreshes and streaming jobs."""
