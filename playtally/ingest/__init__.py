"""Validate landed responses and append new records to the store."""
