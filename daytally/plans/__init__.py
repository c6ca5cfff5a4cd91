"""Batch jobs: each reads sources, applies the operators and writes tables."""
