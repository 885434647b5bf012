"""DataFrame-to-DataFrame jobs of the marketplace model."""
