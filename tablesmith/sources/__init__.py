"""Readers for tables and landing zone files, and helpers for job output directories."""
