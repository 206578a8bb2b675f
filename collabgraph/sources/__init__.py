"""Readers and writers for saved Atom pages, input tables and stored graphs."""
