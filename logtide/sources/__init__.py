"""Readers: tables, text files, relational databases and streams."""
