"""Pipelines that flatten crawled car-listing pages into listing tables."""
