"""Readers of stored feeds, files, message topics and custom line feeds."""
