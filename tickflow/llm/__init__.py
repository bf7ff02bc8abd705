"""Operators that turn crawled text into training data: cleaning, de-duplication, scoring and mixing."""
