"""Structured Streaming versions of the batch jobs.

Each takes a streaming DataFrame, from files or any other source, and an output directory. State is
kept in the output tables rather than bounded by a watermark, so results do not depend on lateness,
arrival order or batch size.
"""
