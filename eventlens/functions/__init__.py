"""Column expressions shared by the jobs: time, text and byte encodings."""
