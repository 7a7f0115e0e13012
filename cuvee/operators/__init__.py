"""DataFrame-to-DataFrame operators of the monthly reconciliation."""
