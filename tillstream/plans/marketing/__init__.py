"""Analytics on app promotion events and marketing channels."""
