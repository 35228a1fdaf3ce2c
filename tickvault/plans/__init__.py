"""End-to-end jobs over a layered warehouse."""
