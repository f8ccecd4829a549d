"""Generic DataFrame operators that are not tied to a specific table.

All operators assume that keys may be heavily skewed: they pre-aggregate before shuffling, split hot
keys, and only broadcast or collect data after checking that it is small.
"""
