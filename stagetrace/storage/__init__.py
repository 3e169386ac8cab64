"""Tables, catalog entries and working directories on shared storage."""
