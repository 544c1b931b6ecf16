"""Readers and cleaners for the raw inputs: price lines, company records, ranking reports."""
