"""Compose a source, transforms and a sink into loads and jobs with run history."""
