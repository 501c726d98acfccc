"""Structured Streaming jobs over delivered catalogue files and service answers.

Each job reads a folder of delivered Parquet files as a stream, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point without losing or repeating input.
"""
