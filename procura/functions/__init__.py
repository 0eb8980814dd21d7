"""Column expressions and filter helpers shared by all reports."""
