"""Operators on DataFrames of points.

A points DataFrame has a ``features`` column of type ``array<double>``. Operators that need to
identify rows also require a unique ``point_id``. Unless documented otherwise, operators skip
invalid points; :mod:`penumbra.operators.validation` reports those rows and why they are invalid.
"""
