"""File utilities, shared scratch space and stored tables for Hadoop-compatible file systems."""
