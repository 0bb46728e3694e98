"""Entity resolution and near-duplicate detection for records whose exact-match keys differ."""
