"""Readers and writers for datasets, text files, the warehouse, databases and scratch space."""
