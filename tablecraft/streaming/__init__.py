"""Streaming queries that incrementally update a stored result.

Each query processes the available input and stops, unless it is given a trigger ``interval``.
Restarting from the same checkpoint directory neither loses nor duplicates rows.
"""
