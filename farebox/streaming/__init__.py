"""Structured Streaming versions of staging, the fact load and hourly pickups.

All queries read files as they land (one or more files per micro-batch), keep
their progress in a checkpoint folder and can be stopped and restarted at any
point: a restart neither skips nor repeats a file.
"""
