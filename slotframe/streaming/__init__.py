"""Incremental versions of the cleaning, slot, totals and audit jobs."""
