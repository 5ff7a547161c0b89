"""Column expressions shared by the jobs: parsing, ratios and list texts."""
