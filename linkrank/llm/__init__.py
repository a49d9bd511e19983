"""Operators and jobs that prepare training text: quality, duplicates, leaks, mixing and packing."""
