"""Jobs that fit, compare, tune and save credit default models."""
