"""Quality filtering for training documents."""
