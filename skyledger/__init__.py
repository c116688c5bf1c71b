"""Flight data on Spark: load raw feeds, enrich flights, publish snapshots and report on them."""
