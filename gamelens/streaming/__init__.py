"""Structured Streaming versions of the review jobs.

Sources are folders of Parquet files that arrive over time; every query
keeps a checkpoint folder, so a stopped query resumes from its last
committed micro-batch without losing or repeating rows.
"""
