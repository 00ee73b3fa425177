"""Readers for the three inputs (and the raw delivered sales files)."""
