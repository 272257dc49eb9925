"""Streaming loads for incoming files and queued requests."""
