"""Batch jobs that keep stored tables up to date and are safe to retry after a failure."""
