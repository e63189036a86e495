"""Jobs that group, nest, union and denormalize tables."""
