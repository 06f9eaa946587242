"""Readers and writers for the export, the request tables and result files."""
