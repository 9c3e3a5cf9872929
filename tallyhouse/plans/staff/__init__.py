"""Employee, department and project jobs: listings, rosters, aggregate reports and updates through views."""
