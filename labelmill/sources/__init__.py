"""Readers and writers for tables, CSV deliveries and saved models."""
