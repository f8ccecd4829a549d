"""The jobs, one package per subject.

In each package ``jobs`` holds the entry points, which take a session and the folder of input tables;
the other modules work on DataFrames; and ``sql`` states the same results in DuckDB's SQL, which the
tests compare them with.
"""
