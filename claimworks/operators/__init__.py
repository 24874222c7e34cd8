"""DataFrame-to-DataFrame operators: billing, checks, reports and analyses."""
