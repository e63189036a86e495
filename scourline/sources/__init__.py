"""Readers and writers for raw tables, files, databases, warehouse zones and intermediate results."""
