"""Finance, risk and collections reports. Loan-day reports read date intervals to avoid shuffling daily rows."""
