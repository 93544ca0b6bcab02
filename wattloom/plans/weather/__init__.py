"""Jobs that process weather time series and join them to readings."""
