"""Readers for the raw tables and spreadsheet exports, and writers for outputs."""
