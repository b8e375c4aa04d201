"""DataFrame-to-DataFrame operators: the reports and the analyses built on them."""
