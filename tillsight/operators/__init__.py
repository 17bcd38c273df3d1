"""DataFrame-to-DataFrame analytics and the transaction generator."""
