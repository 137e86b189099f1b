"""Batch jobs that read the input tables and write tables under an output folder.

All jobs are idempotent: rerunning a completed or interrupted job gives the same result as a single clean run.
"""
