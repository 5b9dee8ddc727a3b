"""Clinical concepts derived from the raw records for each stay or admission."""
