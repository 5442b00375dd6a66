"""Incremental versions of the jobs, on Structured Streaming.

Every stream keeps its progress in a checkpoint under the session's shared
checkpoint folder, keyed by job and input path, so stopping and restarting a
job resumes where it stopped: no input is skipped or processed twice.
"""
