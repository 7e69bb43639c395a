"""Column expressions shared by the analyses: exact measures, text and CSV helpers."""
