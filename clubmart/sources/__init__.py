"""Warehouse reads and atomic table writes."""
