"""Readers and writers for tables, delivered files, scoring requests, model packages and reports."""
