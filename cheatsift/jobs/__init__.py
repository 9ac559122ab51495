"""Batch jobs. Each job writes to subfolders of the given output folder."""
