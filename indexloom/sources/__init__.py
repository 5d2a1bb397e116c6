"""Readers and parsers for landed files, and the connector to relational databases."""
