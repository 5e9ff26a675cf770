"""Jobs that write and maintain the stored tables."""
