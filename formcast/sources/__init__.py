"""Readers and writers for input tables, landing files, CSV and the store that jobs maintain."""
