"""Readers for the servicing system's tables and storage for the data mart's tables."""
