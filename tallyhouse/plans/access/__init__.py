"""Access control auditing based on a log of role and privilege statements. Permissions are reported, not enforced."""
