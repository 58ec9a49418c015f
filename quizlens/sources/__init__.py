"""Readers: response tables, export-file listings and workbook decoding."""
