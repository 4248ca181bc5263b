"""Readers for tables, folders, workbooks, scripts and databases."""
