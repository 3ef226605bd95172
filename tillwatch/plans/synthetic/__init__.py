"""Reproducible synthetic test data of any size, with known injected faults."""
