"""DataFrame transformations that build the master table from saved responses."""
