"""Readers and parsers for the shop's logs, text feeds and message topic."""
