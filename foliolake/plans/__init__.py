"""Batch jobs that load, refine, repair and serve the data lake."""
