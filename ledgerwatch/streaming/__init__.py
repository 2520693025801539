"""Structured Streaming jobs that incrementally update tables as responses and snapshots arrive.

Each job processes the files that have arrived since its last checkpoint and then stops, so it can
safely be rerun with the same `output_dir`.
"""
