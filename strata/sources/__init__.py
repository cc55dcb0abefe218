"""Reading raw tables and extract files, and writing layer tables safely."""
