"""Table readers, file-name parsing and result writers."""
