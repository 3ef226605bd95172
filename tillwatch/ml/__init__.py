"""Chargeback prediction: features, training, run records, scoring and monitoring."""
