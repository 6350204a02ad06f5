"""URL and page analytics from the web server access log."""
