"""Export typed tables to text files. Each job's result is specified by the `.sql` file of the same name."""
