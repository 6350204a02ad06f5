"""Ad click analytics, daily click limits and click fraud detection."""
