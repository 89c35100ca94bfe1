"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the files that arrived since its last run with the same ``out_dir`` and returns
the stored result. Given a ``Pace`` with an interval, it keeps running instead.
"""
