"""Keeping bars and features current: batch upserts, incremental refreshes and streaming jobs."""
