"""Reports implemented as DataFrame transformations over typed league tables."""
