"""End-to-end pipelines that turn an input table or CSV directory into prepared tables and reports."""
