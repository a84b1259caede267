"""Reusable DataFrame-to-DataFrame operators that do not read or publish tables themselves."""
