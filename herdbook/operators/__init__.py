"""DataFrame-to-DataFrame operators: hierarchy, cleaning, reconciliation, reports and more."""
