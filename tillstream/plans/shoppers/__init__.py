"""Shopper behaviour and purchase conversion analytics."""
