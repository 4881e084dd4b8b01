"""Streaming jobs that keep the case state, the trusted table and daily counts current."""
