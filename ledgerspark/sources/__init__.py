"""Readers and writers: landed tables, raw and curated zones, CSV, warehouse."""
