"""Structured Streaming jobs that validate, monitor and reconcile orders as they arrive."""
