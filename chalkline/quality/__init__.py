"""Data quality tests and audits. Each check returns its failing rows, so an empty result means it passed."""
