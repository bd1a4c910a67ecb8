"""Operators: DataFrame -> DataFrame building blocks (cleaning, survivorship, keys, quality, profiling)."""
