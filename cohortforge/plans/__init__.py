"""Cohorts, labelers, flowsheet extracts and reports built from the operators."""
