"""Readers: tables, text files, JSON, JDBC, tab-separated graph files and message feeds."""
