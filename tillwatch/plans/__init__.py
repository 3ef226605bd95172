"""The shop's batch jobs, grouped by domain."""
