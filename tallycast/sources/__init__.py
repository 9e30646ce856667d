"""Readers and writers for input tables, CSV logs, exports and reports."""
