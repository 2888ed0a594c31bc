"""Column expressions shared by the jobs. All are built-in Spark functions."""
