"""Readers of check-in totals and delivered extracts, and writers of results."""
