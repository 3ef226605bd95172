"""Nested documents: building customer documents and reading semi-structured collections."""
