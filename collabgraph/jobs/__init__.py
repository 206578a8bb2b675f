"""Batch jobs that take input tables and write their results under an output root."""
