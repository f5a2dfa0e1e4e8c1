"""Batch jobs that read from a source and write to a target."""
