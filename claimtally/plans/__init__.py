"""Definitions, transformations and refresh jobs for the bronze, silver and gold tables."""
