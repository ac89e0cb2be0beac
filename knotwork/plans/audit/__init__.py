"""Cross-domain input validation, to run before building any graph."""
