"""Readers, writers and directory utilities."""
