"""Column functions: cleaning rules, JSON Lines text and CSV text."""
