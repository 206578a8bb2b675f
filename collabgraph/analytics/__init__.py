"""Catalogue statistics and graph-wide metrics."""
