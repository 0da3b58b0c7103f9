"""Semantic layer for querying metrics by dimension across related tables."""
