"""Generic jobs for building a graph from CSV tables and running algorithms on a saved graph."""
