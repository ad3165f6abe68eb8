"""Reports on the silver tables beyond the three gold KPIs. Each order is counted once, regardless of status."""
