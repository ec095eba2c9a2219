"""Column helpers shared by the operators: predicates, addresses, JSON, time, rounding."""
