"""Jobs that publish the lap table and keep it current."""
