"""Ride-hailing rider analytics: retention, premium conversion and rating predictors."""
