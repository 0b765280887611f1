"""Reading and writing CSV files, workbooks and relational databases."""
