"""Structured Streaming jobs over the payment stream."""
