"""Streaming and incremental jobs that update earlier results when late data arrives."""
