"""Similarity search over names, vectors, documents and matrix columns."""
