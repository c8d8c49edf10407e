"""Sources: the statements folder listing, layout recognition and CSV record parsing."""
