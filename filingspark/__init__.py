"""Spark jobs for monthly credit-register filings: parse, enrich, route,
total, render and check nested XML filings at scale."""

__version__ = "0.1.0"
