"""Readers for landed trip files, the file manifest and the zone lookup."""
