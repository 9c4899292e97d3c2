"""Atomic writers for tables, CSV exports and relational database copies."""
