"""streaming of the assessment engine."""
