"""Readers for stored tables and raw input files."""
