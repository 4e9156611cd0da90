"""Readers of the service's tables, parsers of submissions and JSON renderers."""
