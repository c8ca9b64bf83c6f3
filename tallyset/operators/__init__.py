"""DataFrame operators: tokenizing, keyed aggregates, set operations, layout, sketches."""
