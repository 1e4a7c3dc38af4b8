"""DataFrame-to-DataFrame transformations. None of them runs a Spark action."""
