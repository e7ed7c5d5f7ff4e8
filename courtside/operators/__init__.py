"""DataFrame-to-DataFrame operators: cleaning, cohorts, metrics and the views built on them."""
