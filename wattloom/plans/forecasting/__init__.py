"""Jobs that train models and predict consumption."""
