"""Similarity search and machine learning models over the panel and company lookup tables."""
