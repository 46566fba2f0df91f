"""DataFrame transformations for ratings, predictions, clustering and similarity search."""
