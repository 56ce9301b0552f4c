"""Reusable DataFrame operators. None of them shuffles a group of unbounded size into a single task."""
