"""Storage for job output: persistent tables and scratch space on the shared file system."""
