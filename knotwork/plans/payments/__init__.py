"""Payment fraud detection: find accounts linked to known fraudsters and measure their money flows."""
