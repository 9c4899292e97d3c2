"""Pipelines that chain staging and load jobs, from raw files to the star schema."""
