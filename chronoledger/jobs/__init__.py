"""Batch jobs that read JSON change logs from a root folder and publish tables."""
