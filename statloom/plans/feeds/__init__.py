"""Saved JSON feeds: daily share prices and nested development-project records."""
