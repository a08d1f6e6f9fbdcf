"""Data sources: Parquet tables, CSV lists of app ids, and the two web services."""
