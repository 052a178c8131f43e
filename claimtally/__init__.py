"""Reconcile medical claims with payer remittances on Apache Spark."""
