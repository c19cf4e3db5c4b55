"""Stateless DataFrame transformations that do not read the system clock or persist tables.

Inputs follow the schemas in :mod:`mastline.sources.schemas`, with empty strings already converted to null.
Lookup tables such as cells and handsets are joined without hints: Spark broadcasts them when they are
small enough, and otherwise uses a shuffle join and splits skewed partitions.
"""
