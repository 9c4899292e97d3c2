"""Incrementally update staged and warehouse tables as files and rows arrive."""
