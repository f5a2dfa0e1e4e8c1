"""Readers and writers for raw bar files, the tick topic, lake tables and archives."""
