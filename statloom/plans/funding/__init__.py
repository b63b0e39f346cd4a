"""Venture funding analytics: amounts raised, investors, and their relationship to company outcomes."""
