"""Readers: stored tables, feed lines, edge lists and stored pages."""
