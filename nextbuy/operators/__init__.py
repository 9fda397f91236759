"""DataFrame-to-DataFrame transformations that neither read input files nor write outputs."""
