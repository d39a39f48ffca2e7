"""Readers for the raw exports and event streams, the typed loaders and the warehouse store."""
