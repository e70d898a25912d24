"""Tests for the daybook library."""
