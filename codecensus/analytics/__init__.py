"""Corpus analytics beyond the per-repository metrics."""
