"""Traffic analytics: page views, visitors and sessions."""
