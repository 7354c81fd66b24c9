"""Allowlist and blocklist filtering of web pages by URL and URL alias."""
