"""The star schema: seven staging views, a location lookup, three dimensions and the wide sales fact table."""
