"""Rerunnable writers for tables partitioned by analysis date."""
