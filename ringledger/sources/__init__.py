"""Readers for the source database, table folders, the lake and text files."""
