"""Domain-agnostic, skew-resistant DataFrame operators."""
