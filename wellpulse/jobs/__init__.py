"""Jobs that write tables.

Each job is a function that merges input DataFrames into a ``Store``. Jobs append only missing
rows, so they are idempotent and an interrupted job can be completed by rerunning it.
"""
