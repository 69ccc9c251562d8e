"""Generic DataFrame operators that work on any table and contain no loan-specific logic."""
