"""Readers for the landed tables, raw workbook archives and the version catalog."""
