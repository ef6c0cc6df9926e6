"""Inputs: raw text lines, zip archives, the fixed code tables and stored tables."""
