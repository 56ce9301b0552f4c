"""Data quality and operational audits of the lake's fetches, notifications, files, snapshots and runs."""
