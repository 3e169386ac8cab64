"""Batch jobs: DataFrame transformations and the reports that run them against a data directory."""
