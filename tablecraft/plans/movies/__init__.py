"""Rankings, aggregations and actor collaborations for a film catalog.

Each row is treated as a separate film, even if its catalog ID is duplicated. Names are matched exactly,
including case and whitespace, and a film's full amounts are attributed to each of its credited names.
"""
