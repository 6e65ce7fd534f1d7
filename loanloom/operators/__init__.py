"""Generic DataFrame operators for parent and history tables, independent of the loan schema."""
