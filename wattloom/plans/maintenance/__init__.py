"""Jobs that keep stored tables up to date."""
