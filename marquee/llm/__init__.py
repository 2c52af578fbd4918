"""Operators that turn large text and vector collections into training data."""
