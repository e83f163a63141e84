"""Table operators: schema-agnostic DataFrame transformations."""
