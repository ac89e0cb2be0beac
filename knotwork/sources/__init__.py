"""Readers for input tables, and storage for named tables and graphs."""
