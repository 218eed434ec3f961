"""Batch jobs. Each takes storage locations and chains operators from input to output."""
