"""Production line analysis: plant connectivity, rework loops, bottlenecks and similar nodes."""
