"""functions of the assessment engine."""
