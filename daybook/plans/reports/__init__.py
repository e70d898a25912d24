"""Reporting metrics and time series for owners and analysts."""
