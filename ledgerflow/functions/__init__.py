"""Column expressions shared by the jobs: strict text checks, CSV field splitting and tiers."""
