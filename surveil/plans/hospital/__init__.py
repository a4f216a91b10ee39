"""Analyses of hospital stays and patients."""
