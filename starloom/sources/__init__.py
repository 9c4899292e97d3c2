"""Readers for raw export file deliveries and archives of previously decoded rows."""
