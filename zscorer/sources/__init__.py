"""Reading and writing tables: CSV files, delivered raw lines and committed batches."""
