"""DataFrame transformations. The `date` column of input reviews must already be parsed."""
