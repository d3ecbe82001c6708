"""Readers for input tables and delivered files, and writers for tables and reports."""
