"""Data quality checks for the quote feed, the listed symbols and the stored panel."""
