"""Monthly demand, KPIs and seasonality."""
