"""Operators that prepare training text: deduplication, scans, scoring, decontamination, packing."""
