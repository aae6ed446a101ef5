"""Data quality checks that detect, diagnose and quantify issues in the inputs."""
