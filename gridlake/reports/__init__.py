"""Standings, dashboard datasets and career reports over the star schema."""
