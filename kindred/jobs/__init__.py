"""Batch jobs that read, validate, transform and write data at the given paths."""
