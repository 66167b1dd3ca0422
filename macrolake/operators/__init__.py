"""DataFrame operators from raw pages and lines to silver, gold, monthly features, reports and models."""
