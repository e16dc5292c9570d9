"""End-to-end batch jobs that read inputs, chain operators, and write tables, models and reports."""
