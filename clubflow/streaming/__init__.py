"""Structured Streaming utilities for running a query within a time budget and replaying tables as streams."""
