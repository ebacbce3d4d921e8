"""Row-level expressions shared by the operators."""
