"""Structured Streaming jobs. Each processes the data that has arrived since its last run, then stops.

Checkpoints are stored in ``checkpoints/`` under the job's output folder, which must be on storage shared by all
executors.
"""
