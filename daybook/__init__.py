"""Spark pipelines to load, reconcile and report on multi-owner finance, health and sports data."""

__version__ = "0.1.0"
