"""Surveillance logic, implemented as DataFrame transformations.

Operators do not read input paths or write outputs. Some trigger small Spark jobs while building
their query plan, to compute a median or find a safe way to partition a large group.
"""
