"""sources of the assessment engine."""
