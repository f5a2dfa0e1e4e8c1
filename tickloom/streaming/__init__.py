"""Structured Streaming jobs.

Every job takes a streaming DataFrame, its targets and a ``checkpoint`` directory, and returns the started query.
By default, the query processes the available data and stops; with ``every="10 seconds"`` it runs until stopped.
Restarting a job from the same checkpoint does not lose or duplicate rows.
"""
