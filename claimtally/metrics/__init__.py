"""Metric views: named dimensions and measures, defined in files and queried in any combination."""
