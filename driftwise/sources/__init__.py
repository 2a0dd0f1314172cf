"""Readers and writers of click logs, feature files and run results."""
