"""Column helpers shared by the operators: built-in Spark expressions only."""
