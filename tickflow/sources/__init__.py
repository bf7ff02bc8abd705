"""Readers for the ticket feed, the lookup hash and its edits, and the change log."""
