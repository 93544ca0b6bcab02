"""Reports on energy consumption by location and time."""
