"""Batch jobs that read input folders and write reports or update stored tables."""
