"""Readers for edges and items from tables, text files and streams."""
