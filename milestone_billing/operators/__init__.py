"""DataFrame-to-DataFrame steps composed by the billing pipelines."""
