"""Structured Streaming jobs: running incident counts and pair scoring.

Both read a folder of Parquet files as a stream, keep their progress in a
checkpoint folder and write through fault-tolerant sinks, so a restart after a
stop neither loses nor repeats input.
"""
