"""Structured Streaming forms of the loads: landed pages and items read as file streams."""
