"""Statistical models of how precincts vote."""
