"""Jobs that read orders and publish a set of tables, and the refresh that runs them all."""
