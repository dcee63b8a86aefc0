"""Column expressions: business rules, scores and labels."""
