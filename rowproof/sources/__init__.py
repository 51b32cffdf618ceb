"""Readers and writers: CSV, the landing store, databases, versioned tables and scratch space."""
