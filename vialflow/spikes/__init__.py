"""Spike detection: orders and monthly totals far above a medicine's usual demand."""
