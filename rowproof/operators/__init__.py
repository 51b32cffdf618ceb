"""Schema-agnostic DataFrame operators: rules, validation and skew-safe building blocks."""
