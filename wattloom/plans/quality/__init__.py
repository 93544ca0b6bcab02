"""Jobs that run data quality checks on the inputs."""
