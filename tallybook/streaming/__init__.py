"""Structured Streaming jobs that keep tables up to date between nightly runs.

Entries and reversals can arrive weeks or years late, so no job sets a watermark or drops late rows. Each call
processes the available data and returns the table; reusing the same ``workspace`` resumes from its checkpoint.
"""
