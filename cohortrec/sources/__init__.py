"""Readers and writers: source tables, SQL over them, model tables and reports."""
