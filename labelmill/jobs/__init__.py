"""Batch jobs that write their results to a folder. A rerun overwrites the previous output."""
