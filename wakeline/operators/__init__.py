"""DataFrame -> DataFrame operators over point, step and vessel tables."""
