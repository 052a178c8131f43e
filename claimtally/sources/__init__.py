"""Data sources and storage: input tables, landing areas and stored tables."""
