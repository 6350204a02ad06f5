"""Order payment status and timing."""
