"""Structured Streaming versions of the ingest and rating jobs.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped, and every sink is either Spark's exactly-once file sink or a
keyed merge that leaves the table unchanged when a batch is replayed.
"""
