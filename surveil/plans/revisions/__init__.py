"""Corrections to stored cases and previously published results."""
