"""DataFrame-in, DataFrame-out jobs over the vault tables."""
