"""Reconciliation reports, implemented as plain functions over claim and remittance DataFrames."""
