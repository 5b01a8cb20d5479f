"""Reports over trips, zones, accounts and page views."""
