"""Default dates and business thresholds. The library never reads the system clock."""

from datetime import date

# Reporting date for stock, age and expiry, and the inclusive cutoff date for published history.
AS_OF = date(2024, 12, 31)
CUTOFF = date(2024, 6, 30)

# Distributor stock thresholds, in units.
UNDERSTOCK_THRESHOLD = 100_000
OVERSTOCK_THRESHOLD = 300_000
CRITICAL_STOCK = 10_000

# Valid shelf-life range for an order, in days.
MIN_SHELF_LIFE = 180
MAX_SHELF_LIFE = 1095

# Minimum history required to forecast a medicine, and the forecast horizon in months.
MIN_ORDERS = 12
MIN_MONTHS = 24
HORIZON = 12

# Medicines shown on the dashboard by default.
FEATURED_MEDICINES = ("Velquorin 500", "Ombrathex", "Tazrivane Forte")
