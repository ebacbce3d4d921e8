"""Readers for the lender's input tables and writers for job results."""
