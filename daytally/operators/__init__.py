"""DataFrame operators: report transformations and skew-resistant building blocks."""
