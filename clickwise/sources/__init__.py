"""Readers and writers for click tables, raw feed lines and feature outputs."""
