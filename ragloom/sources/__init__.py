"""Readers and writers for tables, CSV folders and PDF files."""
