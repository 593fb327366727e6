"""Scans and sinks: the raw filing table, the index archive, the manifest and the fetcher."""
