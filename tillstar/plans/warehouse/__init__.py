"""Table transfers between databases, intermediate CSV files and the warehouse."""
