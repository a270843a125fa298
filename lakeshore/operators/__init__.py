"""Generic relational operators built from DataFrame primitives."""
