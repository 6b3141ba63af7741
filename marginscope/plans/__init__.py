"""Runnable jobs: load a dataset folder, run an analysis, store results."""
