"""Readers for tables, file directories, databases and paginated APIs."""
