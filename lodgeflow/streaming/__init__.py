"""Structured Streaming jobs: rental periods, utility charges and stock on hand."""
