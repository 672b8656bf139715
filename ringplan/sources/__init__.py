"""Readers for warehouse tables, landing directories and spreadsheet exports."""
