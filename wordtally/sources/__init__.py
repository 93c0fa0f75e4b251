"""Readers for stored tables and text files."""
