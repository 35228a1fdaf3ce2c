"""Readers for landed files, the wide download, watch lists, feeds and databases."""
