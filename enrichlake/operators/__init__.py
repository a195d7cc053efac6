"""Set-based operators over feed records, bronze and gold tables. DataFrames in, DataFrames out."""
