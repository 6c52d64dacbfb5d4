"""Batch jobs that read from and write to storage paths. Each logs its results and returns a report."""
