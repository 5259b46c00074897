"""Order records: transformation rules, location IDs and versioned updates."""
