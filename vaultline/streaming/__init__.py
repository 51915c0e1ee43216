"""Structured Streaming versions of staging, vault loads and reports.

Every stream keeps its progress in a checkpoint folder, so a stopped query
started again resumes where it left off.  Sinks written from ``foreachBatch``
record each micro-batch in a commit ledger, so a batch Spark replays after a
failure is written once, and nothing is deleted.
"""
