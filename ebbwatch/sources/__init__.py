"""Readers and writers for the raw export, review feed, job output files and stored tables."""
