"""Table and pattern operators, each implemented as a plain DataFrame plan."""
