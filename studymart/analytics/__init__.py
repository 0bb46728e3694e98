"""Reports on the star schema.

Except for ``*_loads`` arguments, inputs are dimension and fact tables with one row per key: either the stored marts
or the latest staging records.
"""
