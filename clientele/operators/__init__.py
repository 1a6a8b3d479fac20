"""Business rules as DataFrame-to-DataFrame operators."""
