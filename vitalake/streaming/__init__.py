"""Structured Streaming jobs: incremental bronze ingestion, running counts and note coding.

Each job reads a landing folder as a file stream (new files are picked up as they
arrive), keeps its progress in a checkpoint folder, and writes through an exactly-once
sink, so a restarted job resumes without losing or repeating rows.
"""
