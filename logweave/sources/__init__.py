"""Readers of topic records and rolled log files."""
