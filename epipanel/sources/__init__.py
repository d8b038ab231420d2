"""Readers for inputs and writers for tables and exports."""
