"""Readers for raw inputs and writers for staged tables, marts and reports."""
