"""Transit network analysis: shortest routes for trips and the impact of station closures."""
