"""Schemas, readers and typing of raw inputs."""
