"""Tests for the rowproof library."""
