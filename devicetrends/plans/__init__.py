"""Whole reports built from the operators: cleaning, matrix, badges, charts, deliveries."""
