"""Composite dataflows: staging, fact loads, the end-to-end run and the reports."""
