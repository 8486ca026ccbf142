"""Reading landed tables and files, and building and sending API requests."""
