"""The batch jobs that build, publish and maintain the mart."""
