"""Jobs that load, clean, merge and validate the raw inputs."""
