"""Jobs that fit models to analyse meters, homes and appliances."""
