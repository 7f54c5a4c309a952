"""Readers: stored tables with fixed schemas and booking spreadsheets."""
