"""Core DataFrame transformations for quotes, ticks and bars."""
