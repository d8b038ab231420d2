"""DataFrame transformations that build the daily history from raw inputs."""
