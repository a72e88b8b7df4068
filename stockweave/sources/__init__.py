"""Readers for the stored tables and for landed vendor responses."""
