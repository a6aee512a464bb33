"""Batch jobs that read and write directories. Jobs never overwrite output and are safe to rerun if interrupted."""
