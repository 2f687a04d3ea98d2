"""Readers for tables, response pages, sheet exports and the portal database."""
