"""Report operators: pure DataFrame -> DataFrame transformations."""
