"""DataFrame-to-DataFrame operators: cleaning, validation, routing, checks, reports, alerts."""
