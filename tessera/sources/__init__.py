"""Readers with declared schemas for the input tables, and table sinks."""
