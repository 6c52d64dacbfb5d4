"""Raw event file readers and the Parquet storage layouts used by the jobs.

Writers are append-only: they never delete or overwrite output from earlier runs.
"""
