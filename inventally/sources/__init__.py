"""Readers and writers for tables, delimited text, SQL files and shared storage."""
