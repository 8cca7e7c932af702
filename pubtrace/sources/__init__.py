"""Input schemas, dated snapshots, exchange files and stage tables."""
