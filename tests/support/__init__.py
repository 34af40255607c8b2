"""Test helpers: synthetic tables, naive reference implementations, and comparison utilities."""
