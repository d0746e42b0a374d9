"""Gold-layer marts: live marts, per-poll backfills and the keyed emergency board."""
