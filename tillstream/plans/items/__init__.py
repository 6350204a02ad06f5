"""Item and category rankings by view count."""
