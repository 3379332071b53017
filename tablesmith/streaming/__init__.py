"""Incremental jobs. Each processes the data landed since its last run in micro-batches, then stops."""
