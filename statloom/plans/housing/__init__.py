"""Rental property investment analysis: cash flows, screening and market segmentation from wide-format housing data."""
