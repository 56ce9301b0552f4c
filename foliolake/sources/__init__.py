"""Data sources and sinks: input tables, feeds, the raw layer and the refined table."""
