"""Readers and writers for source tables, persisted state, CSV exports and scratch space."""
