"""Utilities that keep query plans parallel and restartable under data skew."""
