"""Readers and writers for CSV exports, JSON documents, lookup tables and saved tables."""
