"""Streaming versions of the batch jobs, for data that arrives during a tournament."""
