"""Detection of suspicious logins and payments."""
