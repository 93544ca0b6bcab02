"""Jobs that build and profile the enriched table and the feature tables."""
