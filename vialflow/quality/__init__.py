"""Data quality audits for stored orders."""
