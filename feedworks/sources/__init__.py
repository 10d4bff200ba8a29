"""Readers that turn stored lines, documents, API pages, logs and listings into DataFrames."""
