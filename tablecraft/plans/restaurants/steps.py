"""Common fit/transform interface for restaurant features.

A ``fit_*`` function computes the table-wide statistics it needs and returns a ``Transform`` that adds
feature columns. Fits are independent, so they can run concurrently and none has to recompute
another's joins.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]
