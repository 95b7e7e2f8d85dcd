"""Identity resolution between chat contacts and users of the in-person programme."""
