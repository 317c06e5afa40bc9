"""Customer analytics: purchase behaviour and entity resolution of accounts into persons and households."""
