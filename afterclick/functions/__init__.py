"""Column expressions. All use built-in Spark functions, so none of them starts a Python worker."""
