"""Analyses of a sports club's facilities, members and bookings."""
