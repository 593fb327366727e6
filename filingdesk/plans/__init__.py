"""Composite jobs: loads, backfills, gates and the daily run."""
