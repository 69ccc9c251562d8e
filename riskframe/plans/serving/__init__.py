"""Model serving jobs: lookups, scoring and explanations."""
