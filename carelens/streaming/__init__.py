"""Structured Streaming jobs that keep results current as monthly submissions arrive.

Each job reads its extracts as file streams, keeps its progress in a
checkpoint folder and its results in a Parquet table it updates in place, so
a stopped job resumes where it left off and re-reading rows changes nothing.
"""
