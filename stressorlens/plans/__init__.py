"""plans of the assessment engine."""
