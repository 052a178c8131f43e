"""Models and statistics learned from reconciled claims."""
