"""Feature engineering recipes that turn readings and side tables into numeric model inputs."""
