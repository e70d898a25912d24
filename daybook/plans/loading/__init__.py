"""Merge landed rows into the stored tables."""
