"""Typed reads of the stored tables and parsing of webhook bodies."""
