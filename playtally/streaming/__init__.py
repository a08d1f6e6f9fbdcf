"""Streaming jobs that consume a store's landing table and update other tables exactly once."""
