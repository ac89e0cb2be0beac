"""Nearest-neighbour search over precomputed node embeddings."""
