"""Schedulable end-to-end jobs that combine sources, ingestion and reports."""
