"""Readers that turn stored inputs into batch or streaming DataFrames."""
