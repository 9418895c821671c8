"""Batch jobs. Each reads from input directories, writes its outputs and returns them as written."""
