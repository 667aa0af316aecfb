"""Readers for landed tables, spec-driven scans and raw folders."""
