"""Strategies for matching names against the master list, from literal to fuzzy."""
