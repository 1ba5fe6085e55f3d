"""Reusable DataFrame operators: selections, as-of lookups, zonal statistics, windows, sampling, upkeep."""
