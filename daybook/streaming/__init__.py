"""Structured Streaming jobs that process files as they arrive.

These jobs use no watermarks, because data can arrive arbitrarily late and must never be dropped.
State that grows with the row count is therefore persisted in tables, and Spark's state store holds
only a few values per owner.
"""
