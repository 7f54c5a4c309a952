"""Whole plans and runnable jobs composed from the operators."""
