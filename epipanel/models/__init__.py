"""Curve fitting and models trained across locations."""
