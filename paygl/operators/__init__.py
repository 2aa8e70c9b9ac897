"""Reusable DataFrame operators: dated joins, rule matching, allocation, double entry."""
