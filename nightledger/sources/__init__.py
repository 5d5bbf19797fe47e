"""Data sources: the drop folder and its three feeds, spreadsheets, and the bank's source tables."""
