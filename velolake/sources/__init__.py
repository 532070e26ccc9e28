"""Schemas, data lake layout, and table readers and writers."""
