"""Data sources and sinks: raw tables, landing directories, lake tables and scratch storage."""
