"""Reading and writing the tables the jobs exchange."""
