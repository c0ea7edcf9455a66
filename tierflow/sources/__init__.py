"""Readers and writers: landed tables, CSV and JSON feeds, layer tables and serving."""
