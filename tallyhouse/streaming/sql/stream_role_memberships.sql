FROM {direct_memberships}
