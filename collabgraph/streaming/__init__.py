"""Structured Streaming jobs. Each takes an input stream and a root directory for its tables and checkpoint.

`start` returns the running query; restarting with the same root resumes from the checkpoint. Late data is never
dropped, so no watermarks are used.
"""
