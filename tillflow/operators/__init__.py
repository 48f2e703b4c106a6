"""Reusable DataFrame operators: line versions, fan-out joins, sketches, baskets, series."""
