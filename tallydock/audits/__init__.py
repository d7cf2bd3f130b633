"""Data quality checks for raw files and typed tables. Each job's result is defined by its matching `.sql` file."""
