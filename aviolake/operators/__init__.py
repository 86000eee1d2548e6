"""DataFrame-to-DataFrame operators: cleaning, quality, gold, staging, views, reports, search."""
