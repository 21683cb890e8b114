"""Readers and writers for report files, metadata folders and warehouse tables."""
