"""Readers for tables and CSV files, and writers for reports and keyed tables."""
