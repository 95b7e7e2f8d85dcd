"""The table dependency graph and the jobs that build, test and refresh stored tables."""
