"""Generic DataFrame operations that are independent of any specific table."""
