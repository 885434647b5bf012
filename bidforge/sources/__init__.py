"""Readers and writers for the marketplace's raw sources and exports."""
