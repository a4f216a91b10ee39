"""Incidence per 100,000 residents and the tables published from it."""
