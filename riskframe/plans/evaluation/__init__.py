"""Jobs that measure how well scores predict defaults."""
