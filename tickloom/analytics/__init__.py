"""Indicators, risk measures and summaries of stored ticks and bars."""
