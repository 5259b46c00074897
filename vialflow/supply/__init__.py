"""Supply-chain stock, waste and lead-time analytics."""
