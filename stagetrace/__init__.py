"""Batch and streaming pipelines that attribute factory sensor readings to the products being manufactured."""
