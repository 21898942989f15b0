"""Batch jobs: each reads its inputs, writes its results, and is safe to rerun after any failure."""
