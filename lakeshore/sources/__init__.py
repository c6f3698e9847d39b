"""Readers of input tables, landed files and message-topic records."""
