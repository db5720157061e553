"""Readers of landed tables, recorded API responses and JSON landings."""
