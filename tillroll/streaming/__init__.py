"""Streaming jobs: incremental landing, staging and revenue maintained from arriving files."""
