"""Readers and writers: source tables, the lake layout and catalog registration,
landing CSV files and file-arrival events."""
