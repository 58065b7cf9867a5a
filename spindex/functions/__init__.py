"""Column expressions used by the jobs: text rules, stemming steps, number words."""
