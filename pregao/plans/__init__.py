"""Whole jobs built from the operators: queries, table storage and builds."""
