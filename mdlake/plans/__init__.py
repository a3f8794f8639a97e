"""Runnable jobs: each reads a vault's tables from a folder, runs one operator
with its standard parameters, and returns (and where the job stores state,
writes) the result."""
