"""Sinks and load modes: Parquet writes, partitioned and clustered layouts,
quoted CSV, and a store of named tables supporting append, replace and
reset."""
