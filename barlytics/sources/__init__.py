"""Readers for the raw inputs and the month-partitioned table store."""
