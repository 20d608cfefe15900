"""Ad and advertiser history across snapshots: changes, lifetimes, state tables and duplicates."""
