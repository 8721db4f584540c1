"""Schema-agnostic ``DataFrame -> DataFrame`` transformations."""
