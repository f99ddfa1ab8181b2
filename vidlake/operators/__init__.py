"""Table operators: ``DataFrame -> DataFrame`` functions on landing and archive tables."""
