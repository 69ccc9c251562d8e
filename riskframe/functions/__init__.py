"""Scalar building blocks: SQL expressions, naming rules and small numeric helpers."""
