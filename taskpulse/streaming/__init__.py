"""Structured Streaming loads that keep the marts current."""
