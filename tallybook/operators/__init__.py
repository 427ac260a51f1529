"""Domain-agnostic DataFrame operators. Each documents its behaviour under key skew."""
