"""operators of the assessment engine."""
