"""Reusable building blocks of the marts and reports."""
