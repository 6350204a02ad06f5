"""Detection of failed logins and account attacks."""
